"""Read raw files archived as snapshot table rows and restore them to folders for replay."""

import math
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    udf,
    xxhash64,
)

from chartmill import files
from chartmill.schemas import RESOURCES, UPLOAD_COLUMNS
from chartmill.sources import staging
from chartmill.sources.bronze import bronze_folder, partition_by_upload_date
from chartmill.sources.chart_files import FILED_CONTENTS, FILED_NAMES
from chartmill.sources.warehouse import Warehouse

_BRONZE_PATH_PATTERN = (
    r"\Abronze/([^/]+)/year=([0-9]{1,18})/month=([0-9]{1,18})/day=([0-9]{1,18})/"
)
_NUM_SHARDS = 64
_FILES_PER_SHARD = 5_000


def archived_bronze_lines(landed_lines: DataFrame) -> DataFrame:
    """Return the ``resource``, upload date and ``line`` of archived lines from known bronze folders."""
    upload_date_columns = (
        regexp_extract("file_path", _BRONZE_PATH_PATTERN, group)
        .try_cast("bigint")
        .alias(column)
        for group, column in enumerate(UPLOAD_COLUMNS, start=2)
    )
    resource = regexp_extract("file_path", _BRONZE_PATH_PATTERN, 1)
    return landed_lines.where(resource.isin(*RESOURCES)).select(
        resource.alias("resource"), *upload_date_columns, "line"
    )


def restore_bronze_files(warehouse: Warehouse, landed_lines: DataFrame) -> None:
    """Restore archived lines, including malformed ones, to the date partitions of an empty bronze layer."""
    spark = warehouse.spark
    bronze_root = f"{warehouse.root}/bronze"
    if files.list_child_names(spark, bronze_root):
        raise FileExistsError(f"{bronze_root} is not empty")
    staging_path = warehouse.staging_folder(
        "restored_bronze", staging.resolve_load_id(None)
    )
    lines = partition_by_upload_date(archived_bronze_lines(landed_lines))
    lines.write.partitionBy("resource", *UPLOAD_COLUMNS).text(staging_path)
    files.make_folder(spark, bronze_root)
    for resource in RESOURCES:
        if files.exists(spark, f"{staging_path}/resource={resource}"):
            files.move(
                spark,
                f"{staging_path}/resource={resource}",
                bronze_folder(warehouse, resource),
            )


def _write_files_directly(deliveries: DataFrame, root: str) -> DataFrame:
    """Add each delivery's ``path`` under a mounted folder. Evaluating the column writes the file as a side effect."""

    def write_file(path: str, content: bytes | None) -> str:
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        # Open without truncating so that a retry, which writes the same bytes, cannot affect a concurrent reader.
        with open(
            os.open(f"{root}/{path}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            file.write(content or b"")
        return path

    shard = pmod(xxhash64("file_id"), lit(_NUM_SHARDS))
    path = format_string("%d/%d_%x.csv", shard, "file_id", xxhash64("content"))
    write_file_udf = udf(write_file, "string", useArrow=False).asNondeterministic()
    return deliveries.withColumn(
        "path", write_file_udf(path, col("content").cast("binary"))
    )


def _write_files_with_spark(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write one file per delivery and add its ``slot``: the shard and the file index that Spark assigns within it.

    Each shard is written by a single task, so the commit moves a few folders instead of every file.
    """
    num_shards = max(_NUM_SHARDS, math.ceil(deliveries.count() / _FILES_PER_SHARD))
    sharded_df = deliveries.withColumns(
        {"shelf": pmod(xxhash64("file_id"), num_shards), "digest": xxhash64("content")}
    )
    sort_columns = ["file_id", "digest"]
    sorted_df = sharded_df.repartitionById(
        num_shards, col("shelf").cast("int")
    ).sortWithinPartitions("shelf", *sort_columns)
    sorted_df.select("shelf", "content").write.option(
        "maxRecordsPerFile", 1
    ).partitionBy("shelf").text(folder)
    file_index = (
        row_number().over(Window.partitionBy("shelf").orderBy(*sort_columns)) - 1
    )
    return sharded_df.withColumn("slot", format_string("%d/%03d", "shelf", file_index))


def restore_chart_folder(deliveries: DataFrame, folder: str) -> None:
    """Restore archived deliveries to a new folder as one file each, keyed by ``file_id``.

    Original file names may be duplicated or invalid on the file system, so they are stored in a manifest table
    next to the files for ``read_chart_folder``. The manifest also records the original sizes, because Spark's
    writer appends a newline to every file. That writer is slower, so it is used only for unmounted storage.
    """
    if files.exists(deliveries.sparkSession, str(folder)):
        raise FileExistsError(folder)
    if local_root := files.get_local_path(
        deliveries.sparkSession, f"{folder}/{FILED_CONTENTS}"
    ):
        files_df = _write_files_directly(deliveries, local_root)
        location_column = "path"
    else:
        files_df = _write_files_with_spark(deliveries, f"{folder}/{FILED_CONTENTS}")
        location_column = "slot"
    manifest = files_df.select(
        "file_id",
        "file_name",
        "arrived_at",
        octet_length("content").alias("size"),
        location_column,
    )
    manifest.write.parquet(f"{folder}/{FILED_NAMES}")
