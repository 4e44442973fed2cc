"""Reading tokenizer files."""

import os

from pyspark.sql import SparkSession

from chartmill import files

# The marker that SentencePiece uses for a space.
SPACE_PIECE = "▁"


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file, which travels with the tasks, so executors need no copy of it.

    The folder is a local path or a URI that Spark can read. It defaults to the variable ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    uri = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
    return files.read_bytes(spark, f"{uri.rstrip('/')}/{name}")
