"""Read and parse chart CSV files. A delivery is a row with a ``file_name`` and the file's full ``content``.

Deliveries come from a directory or an archive table. All transformations are row-wise and need no shuffle,
so they also work on streaming DataFrames.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    udf,
    upper,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from chartmill import files
from chartmill.functions import csv_text
from chartmill.functions.dates import parse_partial_date
from chartmill.schemas import CHART_KEYS, TABLE_SCHEMAS
from chartmill.session import create_literal_df

# The columns of a chart file, in their usual order.
CSV_COLUMNS = (
    "rank",
    "uri",
    "artist_names",
    "track_name",
    "source",
    "peak_rank",
    "previous_rank",
    "weeks_on_chart",
    "streams",
)

# Chart file names: <kind>-<country>-<frequency>-<date>.csv, where the date may be a range <date>--<date>.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FILE_NAME_PATTERN = rf"(?i)\A(?:regional|viral)-([a-z]+)-(weekly|daily)-({_DATE_PATTERN})(?:--{_DATE_PATTERN})?\.csv"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A directory restored from an archive stores deliveries as numbered files, plus a manifest table of their names.
FILED_CONTENTS = "filed_contents"
FILED_NAMES = "filed_names"
_BYTES_PER_TASK = 32 * 2**20


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str, recursive: bool
) -> DataFrame:
    """Read the files in a directory as binary, including subdirectories only if ``recursive`` is set.

    The listing is always recursive, as Spark would otherwise infer partitions from directory names containing '='.
    """
    files_df = reader.load(folder, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True)
    depth = (
        len(re.findall("[^/]+", files.qualify_path(files_df.sparkSession, folder))) + 1
    )
    return (
        files_df
        if recursive
        else files_df.where(regexp_count("_metadata.file_path", lit("[^/]+")) == depth)
    )


def _to_deliveries(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS arrived_at",
        "string(content) AS content",
    )


def _list_skipped_files(files_df: DataFrame, folder: str, recursive: bool) -> list[str]:
    """Return the paths of hidden and empty files, which Spark's file sources silently skip."""
    spark, folders, skipped_paths = files_df.sparkSession, [folder], []
    while folders:
        unread = [
            path
            for (path,) in files.list_paths(spark, folders)
            .join(files_df, "path", "left_anti")
            .collect()
        ]
        is_file = {
            path: files.get_file_size(spark, path) is not None for path in unread
        }
        skipped_paths += filter(is_file.get, unread)
        folders = [
            path
            for path in unread
            if recursive and not is_file[path] and path.split("/")[-1][0] not in "._"
        ]
    return skipped_paths


def _estimate_read_partitions(manifest_df: DataFrame) -> int:
    file_count, total_bytes = manifest_df.agg(count("*"), F.sum("size")).first()
    return max(
        min(file_count, manifest_df.sparkSession.sparkContext.defaultParallelism),
        (total_bytes or 0) // _BYTES_PER_TASK + 1,
    )


def _read_content_directly(manifest_df: DataFrame, local_root: str) -> DataFrame:
    """Add a ``content`` column by reading each ``path`` from a locally mounted directory.

    This avoids a file listing, and queries that do not use ``content`` open no files.
    """

    def read_file(path: str) -> bytes:
        with open(f"{local_root}/{path}", "rb") as file:
            return file.read()

    partitioned_df = manifest_df.repartition(
        _estimate_read_partitions(manifest_df), "path"
    )
    return partitioned_df.withColumn(
        "content", udf(read_file, "binary", useArrow=False)("path")
    )


def _read_content_with_spark(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``content``. Partitions are sized by bytes, as Spark would start a task for every few files."""
    key_exprs = {
        "path": substring_index("path", "/", -2),
        "slot": regexp_replace(
            substring_index("path", "/", -2),
            r"\Ashelf=([0-9]+)/.*\.c([0-9]+)\..*",
            "$1/$2",
        ),
        "file_id": regexp_extract("path", r"/file_id=(-?[0-9]+)/[^/]*\z", 1).cast(
            "bigint"
        ),
    }
    join_key = next(column for column in key_exprs if column in manifest_df.columns)
    files_df = _read_binary_files(
        manifest_df.sparkSession.read, folder, recursive=True
    ).select(key_exprs[join_key].alias(join_key), "content")
    joined_df = files_df.coalesce(_estimate_read_partitions(manifest_df)).join(
        manifest_df, join_key, "right"
    )
    return joined_df.withColumn("content", expr("if(size = 0, X'', content)"))


def _read_restored_files(spark: SparkSession, folder: str) -> DataFrame:
    manifest_df = spark.read.parquet(f"{folder}/{FILED_NAMES}")
    contents_dir = f"{folder}/{FILED_CONTENTS}"
    if "path" in manifest_df.columns and (
        local_root := files.get_local_path(spark, contents_dir)
    ):
        files_df = _read_content_directly(manifest_df, local_root)
    else:
        files_df = _read_content_with_spark(manifest_df, contents_dir)
    return files_df.selectExpr(
        "file_id",
        "file_name",
        "arrived_at",
        "string(substring(content, 1, size)) AS content",
    )


def read_chart_folder(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Read each file in a directory as a delivery, optionally recursively. A missing directory yields no rows.

    Hidden files are never charts and are returned with empty content. The directory is listed eagerly, so files
    that arrive later do not affect the result. A directory restored from an archive is read through its manifest.
    """
    folder = str(folder)
    if not files.exists(spark, folder):
        return create_literal_df(spark, [], TABLE_SCHEMAS["chart_files"])
    if files.exists(spark, f"{folder}/{FILED_NAMES}"):
        return _read_restored_files(spark, folder)
    files_df = _read_binary_files(spark.read, folder, recursive)
    placeholder_rows = [
        (path, None, 0, b"")
        for path in _list_skipped_files(files_df, folder, recursive)
    ]
    return _to_deliveries(
        files_df.union(create_literal_df(spark, placeholder_rows, _FILE_SCHEMA))
    )


def stream_chart_folder(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Stream the files in a directory as deliveries, including subdirectories if ``recursive`` is set."""
    return _to_deliveries(
        _read_binary_files(files.create_stream_reader(spark), str(folder), recursive)
    ).drop("file_id")


def chart_kind(file_name: Column | str) -> Column:
    """Extract the chart kind, 'regional' or 'viral', from the name of an accepted file."""
    return lower(substring_index(file_name, "-", 1))


def classify_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, if it is 'accepted', its ``country``, ``chart_type`` and ``chart_date``.

    Only the file name is validated. Rejected files get the status 'not_csv', 'bad_name' or 'bad_date'.
    """
    file_name = col("file_name")
    country, frequency, start_date = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    status = (
        when(~file_name.endswith(".csv"), "not_csv")
        .when(~file_name.rlike(_FILE_NAME_PATTERN), "bad_name")
        .when(isnull("_date"), "bad_date")
        .otherwise("accepted")
    )
    is_accepted = col("status") == "accepted"
    return (
        deliveries.withColumn("_date", parse_partial_date(start_date))
        .withColumn("status", status)
        .select(
            *deliveries.columns,
            "status",
            when(is_accepted, upper(country)).alias("country"),
            when(is_accepted, frequency).alias("chart_type"),
            when(is_accepted, col("_date")).alias("chart_date"),
        )
    )


def parse_chart_records(deliveries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse accepted files into rows of the ``keep`` columns, the chart keys and the untrimmed CSV string values.

    Columns are resolved by each file's header. Missing columns and cells default to ''.
    """
    passthrough_columns = [*keep, *CHART_KEYS]
    positions = transform(
        lit(list(CSV_COLUMNS)), lambda name: csv_text.column_index("header", name)
    )
    cell_exprs = (
        f"coalesce(get(cells, positions[{index}]), '') AS {name}"
        for index, name in enumerate(CSV_COLUMNS)
    )
    return (
        classify_files(deliveries)
        .where("status = 'accepted'")
        .select(
            *passthrough_columns,
            csv_text.split_records(col("content")).alias("records"),
        )
        .withColumn("header", csv_text.split_cells(get("records", 0)))
        .withColumn("positions", positions)
        .selectExpr(
            *passthrough_columns,
            "positions",
            "explode(slice(records, 2, array_size(records))) AS record",
        )
        .withColumn("cells", csv_text.split_cells("record"))
        .selectExpr(*passthrough_columns, *cell_exprs)
    )
