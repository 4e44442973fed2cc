"""Incremental table updates that produce the same result as a full rebuild.

Each job takes a ``load_id``. To resume an interrupted job, rerun it with the same ID.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chartmill.functions.dates import date_literal
from chartmill.plans import restatement
from chartmill.plans.models import MODELS, STREAMS_TABLE
from chartmill.plans.silver import get_latest_versions
from chartmill.session import materialize
from chartmill.sources.warehouse import Warehouse


def merge_silver(
    warehouse: Warehouse, table: str, batch_df: DataFrame, load_id: str
) -> DataFrame:
    """Upsert a batch of new silver rows into a silver table without reading older bronze data.

    An existing row is replaced only by a version that would supersede it in a full rebuild, and only partitions
    that gain or lose a row are rewritten. Returns the table with an ``action`` per row: 'inserted', 'updated'
    or 'unchanged'.
    """
    warehouse.create_if_absent(table, batch_df, MODELS[table].partition_by)
    target_df = warehouse.read(table)
    batch_df = materialize(batch_df)
    matched_df = target_df.join(batch_df.select("id"), "id", "left_semi")
    versions = matched_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    old_partition = expr("max(if(is_new, NULL, extraction_date))").over(
        Window.partitionBy("id")
    )
    latest_versions = get_latest_versions(
        versions.withColumn("old_partition", old_partition)
    )
    changes = warehouse.stage(
        f"{table}_changes", load_id, latest_versions.where("is_new")
    )

    affected_partitions = changes.selectExpr(
        "explode(array_compact(array(extraction_date, old_partition)))"
    ).distinct()
    if dates := [day for (day,) in affected_partitions.collect()]:
        is_affected = col("extraction_date").isin(*map(date_literal, dates))
        unchanged_df = target_df.where(is_affected).join(
            changes.select("id"), "id", "left_anti"
        )
        merged_df = MODELS[table].clustered(
            unchanged_df.unionByName(changes.select(*target_df.columns))
        )
        warehouse.replace_partitions(
            table, merged_df, load_id, cleared=[day.isoformat() for day in dates]
        )
    actions = changes.selectExpr(
        "id", "if(old_partition IS NULL, 'inserted', 'updated') AS action"
    )
    return (
        warehouse.read(table)
        .join(actions, "id", "left")
        .fillna({"action": "unchanged"})
    )


def restate_track_streams(
    warehouse: Warehouse, new_entries: DataFrame, catalog: DataFrame, load_id: str
) -> DataFrame:
    """Apply new chart entries to the streams table and return the inserted and updated rows.

    The catalog must be the one the table was built with. An entry affects its country's monthly shares and all
    later running totals. Months before the earliest new entry are therefore left unchanged, and the rest are
    rewritten once from their existing rows and the new entries. The chart table is not read.
    """
    target_df = warehouse.read(STREAMS_TABLE)
    (earliest_date,) = new_entries.agg(F.min("chart_date")).first()
    if earliest_date is None:
        return target_df.limit(0)
    is_affected = col("year_month") >= earliest_date.isoformat()[:7]
    restated_df = restatement.restate_open_months(
        target_df.where(is_affected),
        target_df.where(~is_affected),
        new_entries,
        catalog,
    )
    load_result = warehouse.replace_partitions(
        STREAMS_TABLE, MODELS[STREAMS_TABLE].clustered(restated_df), load_id
    )
    return restatement.get_changed_rows(load_result.rows)
