"""Archive old bronze records that can no longer affect a silver table, so that rebuilds scan less data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from chartmill.jobs.extract import CATALOG_RESOURCES
from chartmill.jobs.report import RunReport
from chartmill.jobs.tables import read_table
from chartmill.operators.cleaning import union_sources
from chartmill.operators.joins import lookup
from chartmill.plans.silver import filter_valid_records
from chartmill.schemas import UPLOAD_COLUMNS
from chartmill.session import run_in_parallel, materialize
from chartmill.sources.bronze import read_bronze, uploaded_before
from chartmill.sources.warehouse import Warehouse


def _flag_archived_records(df: DataFrame, cutoff: date) -> DataFrame:
    """Add ``is_archived``, true for pre-cutoff records except one copy of each latest valid version.

    Pre-cutoff records are given row IDs and materialized so that the IDs are stable join keys. The rows to
    retain are found using only aggregations, which avoids skew from ids with many versions or duplicates.
    """
    is_old = uploaded_before(cutoff)
    old_df = materialize(
        df.where(is_old).withColumn("number", monotonically_increasing_id())
    )
    ts_col = "_extraction_timestamp"
    valid_df = filter_valid_records(old_df)
    latest_df = lookup(
        valid_df,
        valid_df.groupBy("id").agg(F.max(ts_col).alias(ts_col)),
        ["id", ts_col],
        "left_semi",
    )
    retained_df = latest_df.groupBy(*df.columns).agg(F.min("number").alias("number"))
    flagged_df = old_df.join(
        retained_df.selectExpr("number", "false AS is_archived"), "number", "left"
    ).drop("number")
    recent_df = df.where(~is_old).withColumn("is_archived", lit(False))
    return flagged_df.fillna({"is_archived": True}).unionByName(recent_df)


def compact_bronze(warehouse: Warehouse, cutoff: date) -> RunReport:
    """Split each catalog resource into retained and archived records, and count both per upload date.

    A record uploaded before ``cutoff`` is archived if it lacks an id or a name, is superseded by a newer
    pre-cutoff record with the same id, or duplicates a retained record. Both sets are written in full to
    ``bronze_<resource>_compacted``, partitioned by ``is_archived`` and upload date. That table is replaced
    atomically, so reruns are idempotent. The source bronze rows are not modified.
    """

    def compact_resource(resource: str) -> DataFrame:
        table = f"bronze_{resource}"
        partition_cols = ["is_archived", *UPLOAD_COLUMNS]
        flagged_df = _flag_archived_records(
            read_bronze(warehouse, resource), cutoff
        ).hint("rebalance", *partition_cols)
        warehouse.replace(f"{table}_compacted", flagged_df, partition_cols)
        return warehouse.read(f"{table}_compacted").select(
            lit(table).alias("table_name"), *partition_cols
        )

    compacted_df = union_sources(
        run_in_parallel(warehouse.spark, compact_resource, CATALOG_RESOURCES)
    )
    count_exprs = (
        "count(*) AS rows_before",
        "count_if(NOT is_archived) AS rows_kept",
        "count_if(is_archived) AS rows_archived",
    )
    return RunReport(
        compacted_df.groupBy("table_name", *UPLOAD_COLUMNS).agg(*map(expr, count_exprs))
    ).logged("compaction")


def read_compacted(warehouse: Warehouse, cutoff: date, table: str) -> DataFrame:
    """Read a table like ``read_table``, using only the records retained by compaction for pre-cutoff uploads."""
    df = read_table(warehouse, table)
    if not warehouse.exists(f"{table}_compacted"):
        return df
    retained_df = warehouse.read(f"{table}_compacted").where(
        uploaded_before(cutoff) & ~col("is_archived")
    )
    return df.where(~uploaded_before(cutoff)).unionByName(
        retained_df.drop("is_archived")
    )
