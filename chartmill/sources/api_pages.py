"""Parse saved catalog API responses into records and the outcome of each paginated request.

A request is read from page 0 until the first page with one of these outcomes:

* ``missing``: the page was not saved;
* ``failed``: its HTTP status is 400 or higher, or its body is not a JSON object;
* ``empty``: it has no entries;
* ``last``: it has no next-page link;
* ``cap``: it reaches the search page cap.

Profile lookups have no pagination links. Their batches may be empty, and the highest-numbered batch is the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, isnotnull, posexplode, when

from chartmill.functions import json_text
from chartmill.functions.arrays import element_count
from chartmill.functions.dates import utc_date
from chartmill.operators.joins import lookup

SEARCH_RESOURCES = ("albums", "artists", "tracks", "playlists")
FAN_OUT_RESOURCES = ("artist_albums", "album_tracks")
PROFILE_RESOURCE = "artist_enriched"

# Maximum number of pages read per search in a weekly run.
SEARCH_PAGE_CAP = 10
FAILURE_OUTCOMES = ("failed", "missing")

REQUEST_KEYS = ("resource", "request_id")
PAGE_KEYS = (*REQUEST_KEYS, "page_no")


def _parse_response_bodies(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``is_object``, ``next`` and ``entries``. Searches wrap the last two in an envelope."""
    passthrough_columns = [column for column in pages.columns if column != "body"]
    wrapper = col("wrapper")
    envelope = when(wrapper.isNull(), col("top")).otherwise(
        json_text.parse_members_quoting_ambiguous(wrapper["value"])
    )
    entries_field = when(col("resource") == PROFILE_RESOURCE, "artists").otherwise(
        "items"
    )
    return (
        pages.select(
            *passthrough_columns,
            json_text.parse_members_quoting_ambiguous(col("body")).alias("top"),
        )
        .withColumn("wrapper", json_text.member("top", col("resource")))
        .select(
            *passthrough_columns,
            isnotnull("top").alias("is_object"),
            envelope.alias("envelope"),
        )
        .select(
            *passthrough_columns,
            "is_object",
            json_text.member("envelope", "next")["value"].alias("next"),
            json_text.member("envelope", entries_field)["value"].alias("entries"),
        )
        .withColumn("entries", json_text.filled_objects(col("entries")))
    )


def parse_pages(pages: DataFrame, search_page_cap: int = SEARCH_PAGE_CAP) -> DataFrame:
    """Parse each saved page into its ``entries``, ``records`` count and ``ending``.

    ``entries`` holds each record as a JSON string, with null for entries that are not records. ``ending`` is the
    request's outcome if pagination reaches this page, or null if pagination continues.
    """
    page_outcome = (
        when(expr("status >= 400 OR NOT is_object"), "failed")
        .when(col("resource") == PROFILE_RESOURCE, None)
        .when(element_count("entries") == 0, "empty")
        .when(expr("coalesce(next, '') = ''"), "last")
        .when(
            col("resource").isin(*SEARCH_RESOURCES)
            & (col("page_no") == search_page_cap - 1),
            "cap",
        )
    )
    record_count = element_count(array_compact("entries"))
    return _parse_response_bodies(pages).select(
        *PAGE_KEYS,
        "parent_id",
        "fetched_at",
        "market",
        "entries",
        record_count.alias("records"),
        page_outcome.alias("ending"),
    )


def select_page_metadata(parsed_pages: DataFrame) -> DataFrame:
    """Select the page columns needed to determine request outcomes."""
    return parsed_pages.select(*PAGE_KEYS, "parent_id", "ending", "records")


def _aggregate_request_outcomes(page_metadata: DataFrame) -> DataFrame:
    """Compute each request's ``outcome`` and ``pages_read`` using only aggregations, to avoid sorting its pages."""
    # Page 0 and the page after each saved page are expected. An expected page that was not saved is a gap.
    expected_pages = page_metadata.selectExpr(
        *REQUEST_KEYS,
        "page_no",
        "ending",
        "explode(array(0L, bigint(page_no), page_no + 1L)) AS visit",
    ).where("visit >= 0")
    terminal_pages = (
        expected_pages.groupBy(*REQUEST_KEYS, "visit")
        .agg(
            expr(
                "if(bool_or(visit = page_no), max(if(visit = page_no, ending, NULL)), 'missing') AS ending"
            )
        )
        .where("ending IS NOT NULL")
    )
    first_terminal_pages = terminal_pages.groupBy(*REQUEST_KEYS).agg(
        expr("min_by(ending, visit) AS ending"),
        expr("min(visit) AS stop"),
        expr("max(visit) AS after_highest"),
    )
    is_lookup_complete = (
        f"resource = '{PROFILE_RESOURCE}' AND stop = after_highest AND stop > 0"
    )
    return first_terminal_pages.selectExpr(
        *REQUEST_KEYS,
        f"if({is_lookup_complete}, 'last', ending) AS outcome",
        "if(ending IN ('last', 'cap'), stop + 1, stop) AS pages_read",
    )


def build_page_ledger(page_metadata: DataFrame) -> DataFrame:
    """Deduplicate pages and add the request's ``outcome`` and ``pages_read``, plus ``is_read`` and ``is_broken``."""
    distinct_pages = page_metadata.distinct()
    return lookup(
        distinct_pages,
        _aggregate_request_outcomes(distinct_pages),
        REQUEST_KEYS,
        match_nulls=True,
    ).select(
        *PAGE_KEYS,
        "parent_id",
        "records",
        "outcome",
        "pages_read",
        expr("page_no >= 0 AND page_no < pages_read AS is_read"),
        col("outcome").isin(*FAILURE_OUTCOMES).alias("is_broken"),
    )


def request_outcomes(ledger: DataFrame) -> DataFrame:
    """Return one row per request with its outcome and the number of pages and records read."""
    return ledger.groupBy(*REQUEST_KEYS, "outcome", "pages_read").agg(
        expr("sum(if(is_read, records, 0)) AS record_count")
    )


def extract_page_records(
    parsed_pages: DataFrame, selected_pages: DataFrame
) -> DataFrame:
    """Explode the selected pages into JSON records, with ``item_no`` giving each one's index in the page's entries.

    ``selected_pages`` must have one row per page. Its additional columns are passed through to the records.
    """
    distinct_pages = parsed_pages.select(
        *PAGE_KEYS, "entries", "fetched_at", "market"
    ).dropDuplicates(list(PAGE_KEYS))
    entries = distinct_pages.join(selected_pages, list(PAGE_KEYS)).select(
        *selected_pages.columns,
        "fetched_at",
        "market",
        posexplode("entries").alias("item_no", "record"),
    )
    return entries.where("record IS NOT NULL")


def build_lineage_columns(fetched_at: Column, market: Column) -> list[Column]:
    """Build the lineage columns for a record's extraction timestamp, extraction date and market."""
    return [
        fetched_at.alias("_extraction_timestamp"),
        utc_date(fetched_at).alias("_extraction_date"),
        market.alias("_market"),
    ]
