"""Streaming jobs for chart files and chart entries. Results do not depend on arrival order, batching or restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc

from chartmill.functions.dates import date_literal, year_month
from chartmill.jobs.tables import CHART_PARTITIONS, append_charts
from chartmill.operators.cleaning import find_new_rows
from chartmill.plans.silver import parse_chart_entries
from chartmill.schemas import CHART_COLUMNS
from chartmill.session import materialize
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.sinks import KeyedTable, catch_up, upsert_stream

_SEEN_LINES = "chart_lines_seen"
_MONTHLY_TOTALS = "gold_monthly_totals"


def ingest_chart_files(
    warehouse: Warehouse, deliveries: DataFrame, table: str = "chart_entries_streamed"
) -> DataFrame:
    """Append the entries of each streamed delivery to a chart table exactly once, and return the table.

    Deliveries from an archive have a ``file_id``, which is passed through to their entries.
    """
    entries = parse_chart_entries(
        deliveries, keep=["file_id"] if "file_id" in deliveries.columns else []
    )
    warehouse.create_if_absent(table, entries, CHART_PARTITIONS)
    catch_up(
        warehouse,
        table,
        entries,
        lambda batch_df, batch_id: append_charts(
            warehouse, batch_df, f"batch-{batch_id}", table
        ),
    )
    return warehouse.read(table)


def _add_row_hash(entries: DataFrame) -> DataFrame:
    """Select the columns needed for monthly totals, plus a 128-bit hash of all chart columns."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in CHART_COLUMNS)
    hash_exprs = (f"xxhash64({seed}, {hash_inputs}) AS hash_{seed}" for seed in (1, 2))
    return entries.selectExpr("chart_date", "country", "streams", *hash_exprs)


def _aggregate_monthly_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("country", year_month("chart_date").alias("year_month")).agg(
        expr("count(*) AS chart_rows"), expr("sum(streams) AS streams")
    )


def monthly_totals(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Deduplicate chart entries and incrementally update the row count and total streams per country and month.

    Duplicates can arrive arbitrarily late, so every entry must be tracked. Streaming state would have to be
    loaded in full on every run, so the row hashes are stored in a table instead. Each micro-batch reads
    only the affected dates and months.
    """
    hashed_df = _add_row_hash(entries)
    warehouse.create_if_absent(_SEEN_LINES, hashed_df)
    totals_table = KeyedTable(
        warehouse,
        _MONTHLY_TOTALS,
        ["country", "year_month"],
        like=_aggregate_monthly_totals(hashed_df),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = [day for (day,) in batch_df.select("chart_date").distinct().collect()]
        if not dates:
            return
        existing_df = warehouse.read(_SEEN_LINES).where(
            col("chart_date").isin(*map(date_literal, dates))
        )
        warehouse.append(
            _SEEN_LINES,
            find_new_rows(batch_df, existing_df).sortWithinPartitions("chart_date"),
            f"batch-{batch_id}",
        )
        months = [
            date_literal(month)
            for month in sorted({day.replace(day=1) for day in dates})
        ]
        in_affected_months = (col("chart_date") >= months[0]) & trunc(
            "chart_date", "month"
        ).isin(*months)
        totals_table.upsert(
            _aggregate_monthly_totals(
                warehouse.read(_SEEN_LINES).where(in_affected_months)
            ),
            batch_id,
        )

    catch_up(warehouse, _MONTHLY_TOTALS, hashed_df, process_batch)
    return totals_table.read()


def track_totals(
    warehouse: Warehouse, entries: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Incrementally update chart totals per track and country. Only updated totals are joined to the catalog."""
    keys = ["track_id", "country"]
    totals_df = entries.groupBy(*keys).agg(
        expr("count(*) AS chart_rows"),
        expr("sum(streams) AS cumulative_streams"),
        expr("min(chart_date) AS first_chart_date"),
        expr("max(chart_date) AS last_chart_date"),
        expr("min(rank) AS best_rank"),
    )
    names_df = materialize(
        catalog.selectExpr("track_id", "catalog_name AS track_name", "artist_name")
    )
    enriched_df = totals_df.join(names_df, "track_id", "left").select(
        *keys, "track_name", "artist_name", *totals_df.columns[2:]
    )
    return upsert_stream(warehouse, "gold_track_totals", keys, enriched_df)
