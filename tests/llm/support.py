"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chartmill.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "one",
    "  two  words ",
    "É 語 🎵\xa0x",
    "\x00 nul \x01",
    "\ufeffmark",
    "<s> </s>",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_literal_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(partitions)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as values for a single column or tuples for multiple columns."""
    table = df.selectExpr("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [column.to_pylist() for column in table.columns[1:]]
    return values[0] if len(values) == 1 else list(zip(*values, strict=True))


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ra si tu vo we"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_sentences: int, **kwargs: str) -> str:
    return " ".join(
        f"{' '.join(generate_words(rng, rng.randint(4, 12), **kwargs)).capitalize()}."
        for _ in range(n_sentences)
    )


def extract_spans(text: str, spans: list[dict]) -> list[str]:
    return [text[span["start"] : span["end"]] for span in spans]
