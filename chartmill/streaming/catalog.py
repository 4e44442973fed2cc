"""Streaming jobs for catalog records and API responses. Results do not depend on arrival order, batching or restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from chartmill.operators.joins import lookup
from chartmill.plans import silver
from chartmill.sources.api_pages import (
    REQUEST_KEYS,
    parse_pages,
    select_page_metadata,
    build_page_ledger,
    request_outcomes,
)
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.sinks import KeyedTable, catch_up, upsert_stream

_PAGE_TABLE = "harvest_pages"
_STATUS_TABLE = "harvest_requests"
_REQUEST_BUCKETS = 32


def current_albums(
    warehouse: Warehouse,
    search_results: DataFrame,
    discographies: DataFrame | None = None,
) -> DataFrame:
    """Upsert albums into the silver table, keeping the latest extraction regardless of arrival order."""
    return upsert_stream(
        warehouse,
        "silver_albums_live",
        ["id"],
        silver.albums(search_results, discographies),
    )


def request_status(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Update each request's outcome as its pages arrive. The outcome is 'missing' while pages are pending.

    Each response body is parsed once into page metadata. This is stored in a table rather than in streaming
    state, where a request with many pages would be one huge value. Only requests with new pages are recomputed.
    The table is partitioned by a hash bucket of the request keys, so a micro-batch reads only the affected buckets.
    """
    bucket = pmod(F.hash(*REQUEST_KEYS), lit(_REQUEST_BUCKETS))
    metadata_df = select_page_metadata(parse_pages(pages)).withColumn("bucket", bucket)
    warehouse.create_if_absent(_PAGE_TABLE, metadata_df, partition_by=["bucket"])

    def compute_outcomes(pages_df: DataFrame) -> DataFrame:
        return request_outcomes(build_page_ledger(pages_df))

    status_table = KeyedTable(
        warehouse,
        _STATUS_TABLE,
        REQUEST_KEYS,
        like=compute_outcomes(warehouse.read(_PAGE_TABLE)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pages_df = warehouse.append(
            _PAGE_TABLE, batch_df.hint("rebalance", "bucket"), f"batch-{batch_id}"
        ).rows
        buckets = [
            bucket for (bucket,) in new_pages_df.select("bucket").distinct().collect()
        ]
        bucket_pages_df = warehouse.read(_PAGE_TABLE).where(col("bucket").isin(buckets))
        status_table.upsert(
            compute_outcomes(
                lookup(
                    bucket_pages_df,
                    new_pages_df.select(*REQUEST_KEYS).distinct(),
                    REQUEST_KEYS,
                    "left_semi",
                )
            ),
            batch_id,
        )
        if (batch_id + 1) % status_table.compact_every == 0:
            warehouse.replace(
                _PAGE_TABLE,
                warehouse.read(_PAGE_TABLE).hint("rebalance", "bucket"),
                ["bucket"],
            )

    catch_up(warehouse, _STATUS_TABLE, metadata_df, process_batch)
    return status_table.read()
