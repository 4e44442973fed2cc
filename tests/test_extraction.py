"""Tests for API pagination and bronze landing. All responses, including malformed ones, are synthetic."""

import json
from datetime import date
from unittest import mock

import pytest

from chartmill.jobs.extract import ExtractionRun
from chartmill.plans import silver
from chartmill.sources.api_pages import (
    parse_pages,
    select_page_metadata,
    build_page_ledger,
    request_outcomes,
)
from chartmill.sources.bronze import bronze_folder
from tests.support import assert_same_rows, local_path, make_input_df, to_sorted_tuples

UPLOAD_DATE = date(2025, 6, 5)
EXTRACTION_METADATA = {
    "_extraction_timestamp": "2026-04-27T23:59:59.999999+00:00",
    "_extraction_date": "2026-04-27",
    "_market": "FR",
}


def page(
    request_id,
    page_no=0,
    items=({"id": "x"},),
    more=False,
    resource="tracks",
    **overrides
):
    paginated_payload = {"items": items, "next": "url" if more else None}
    envelope = (
        {"artists": items} if resource == "artist_enriched" else paginated_payload
    )
    body = json.dumps(envelope if "_" in resource else {resource: envelope})
    return {
        "resource": resource,
        "request_id": request_id,
        "page_no": page_no,
        "body": body,
    } | overrides


def landed(warehouse, resource):
    partition_dir = (
        local_path(bronze_folder(warehouse, resource)) / "year=2025/month=06/day=05"
    )
    return [
        json.loads(line)
        for path in partition_dir.glob("*.ndjson")
        for line in path.read_bytes().splitlines()
    ]


def test_pagination_ends_at_first_matching_stop_condition(spark):
    lookup_kwargs = {"resource": "artist_enriched"}
    cases = {
        ("one page", "last", 1, 2): [
            page("one page", items=[{"id": "a"}, None, {}, {"id": None}])
        ]
        * 2,
        ("empty", "empty", 1, 1): [
            page("empty", more=True),
            page("empty", 1, [], True),
            page("empty", 2),
        ],
        ("only nulls", "last", 2, 1): [
            page("only nulls", 0, [None], True),
            page("only nulls", 1),
        ],
        ("after last", "last", 1, 1): [
            page("after last"),
            page("after last", 1, status=500),
        ],
        ("gap", "missing", 1, 1): [page("gap", more=True), page("gap", 2)],
        ("no start", "missing", 0, 0): [
            page("no start", 1),
            page("no start", -1),
            page("no start", 2**31 - 1),
        ],
        ("status", "failed", 1, 1): [
            page("status", more=True),
            page("status", 1, status=429),
        ],
        ("html", "failed", 0, 0): [page("html", body="<html>")],
        ("no body", "failed", 0, 0): [page("no body", body=None)],
        ("junk after", "failed", 0, 0): [
            page("junk after", body='{"items":[{"id":1}]},null]} junk')
        ],
        ("two bodies", "failed", 0, 0): [
            page("two bodies", body='{"items":[{"id":1}]},"more":{}')
        ],
        ("quoted items", "empty", 0, 0): [page("quoted items", items='[{"id":1}]')],
        ("quoted envelope", "empty", 0, 0): [
            page("quoted envelope", body=json.dumps({"tracks": ' {"items":[{"a":1}]}'}))
        ],
        ("unwrapped", "last", 1, 1): [
            page("unwrapped", body='{"items": [{"id": 1}], "next": ""}')
        ],
        ("null envelope", "empty", 0, 0): [
            page("null envelope", body='{"tracks": null, "items": [{"id": 1}]}')
        ],
        ("endless", "cap", 10, 10): [page("endless", n, more=True) for n in range(12)],
        ("ends at cap", "last", 10, 10): [
            page("ends at cap", n, more=n < 9) for n in range(10)
        ],
        ("fan-out", "last", 12, 12): [
            page("fan-out", n, more=n < 11, resource="album_tracks") for n in range(12)
        ],
        ("lookup", "last", 3, 2): [
            page("lookup", n, [] if n == 1 else [{"id": "a"}], **lookup_kwargs)
            for n in range(3)
        ],
        ("lookup gap", "missing", 1, 1): [
            page("lookup gap", n, **lookup_kwargs) for n in (0, 2)
        ],
        ("lookup fails", "failed", 1, 1): [
            page("lookup fails", n, status=200 + 300 * n, **lookup_kwargs)
            for n in (0, 1)
        ],
    }
    pages_df = make_input_df(
        spark, "api_pages", *(row for rows in cases.values() for row in reversed(rows))
    )
    assert_same_rows(
        request_outcomes(
            build_page_ledger(select_page_metadata(parse_pages(pages_df)))
        ).drop("resource"),
        cases,
    )


def test_search_lands_full_records_with_padded_dates_and_skips_failed_requests(
    spark, warehouse
):
    record = {
        "id": "t",
        "name": " Ça\n🎵",
        "album": {"release_date": "1996"},
        "unheard_of": [{"release_date": "96-3"}],
    }
    failed_request_pages = page("bad", more=True), page("bad", 1, status=500)
    pages_df = make_input_df(
        spark, "api_pages", page("good", items=[record]), *failed_request_pages
    )
    expected = (
        record
        | {
            "album": {"release_date": "1996-01-01"},
            "unheard_of": [{"release_date": "96-3-01"}],
        }
        | EXTRACTION_METADATA
    )

    report = ExtractionRun(warehouse, pages_df, UPLOAD_DATE, ["tracks", "albums"]).run()
    assert landed(warehouse, "tracks") == [expected]
    assert_same_rows(
        report.summary, [("tracks", 2, 1, 1, 0, False), ("albums", 0, 0, 0, 0, True)]
    )
    assert not report.succeeded

    ExtractionRun(warehouse, pages_df, UPLOAD_DATE, ["tracks"]).land("tracks")
    assert landed(warehouse, "tracks") == [expected, expected]


def test_fan_out_keeps_pages_before_failure_and_nests_parent(spark, warehouse):
    album = {
        "id": "b",
        "name": " LP ",
        "release_date": "2001",
        "artists": [{"id": "a", "name": "Ana"}],
    }
    albums_df = silver.albums(make_input_df(spark, "bronze_albums", album))
    pages = [
        page(
            parent_id,
            page_no,
            more=True,
            resource="album_tracks",
            parent_id=parent_id,
            status=status,
        )
        for parent_id in ("b", "unknown")
        for page_no, status in enumerate([200, 503])
    ]
    pages_df = make_input_df(spark, "api_pages", *pages)
    report = ExtractionRun(
        warehouse, pages_df, UPLOAD_DATE, ["album_tracks"], read=lambda _: albums_df
    ).run()
    expected_parent = album | {
        "name": "LP",
        "release_date": "2001-01-01",
        "album_type": None,
    }
    assert landed(warehouse, "album_tracks") == [
        {"id": "x", "album": expected_parent} | EXTRACTION_METADATA
    ]
    assert_same_rows(report.summary, [("album_tracks", 2, 2, 1, 1, True)])
    assert report.succeeded and report.warnings


def test_parent_and_extraction_metadata_overwrite_existing_fields(spark, warehouse):
    albums_df = silver.albums(
        make_input_df(spark, "bronze_albums", {"id": "b", "name": "LP"})
    )
    other_fields = {
        "id": "[1]",
        "n": 5,
        'a"b': None,
        "text": '{"album":"é\n"}',
        "nested": {"album": [True]},
    }
    records = [
        {"album": {"id": "old"}, "_market": "US"} | other_fields,
        {"album": None},
    ]
    pages_df = make_input_df(
        spark,
        "api_pages",
        page("r", items=records, resource="album_tracks", parent_id="b"),
    )
    extraction = ExtractionRun(
        warehouse, pages_df, UPLOAD_DATE, ["album_tracks"], read=lambda _: albums_df
    )
    for (_, line), preserved_fields in zip(
        to_sorted_tuples(extraction.records("album_tracks"), "item_no", "line"),
        [other_fields, {}],
        strict=True,
    ):
        assert [name for name, _ in json.loads(line, object_pairs_hook=list)] == [
            *preserved_fields,
            "album",
            *EXTRACTION_METADATA,
        ]
        assert (
            json.loads(line)
            == preserved_fields | EXTRACTION_METADATA | {"album": mock.ANY}
            and json.loads(line)["album"]["id"] == "b"
        )


def test_artist_enrichment_is_all_or_nothing_and_registers_table(spark, warehouse):
    known_artists_df = make_input_df(
        spark, "bronze_artists", {"id": "a"}, {"id": "a"}, {"id": None}
    )
    profiles = [{"id": "a", "genres": ["pop"]}, {"id": "other"}, {"id": None}]
    batch = page("run", items=profiles, resource="artist_enriched")

    def enrich(*pages):
        pages_df = make_input_df(spark, "api_pages", *pages)
        extraction = ExtractionRun(
            warehouse,
            pages_df,
            UPLOAD_DATE,
            ["artist_enriched"],
            read=lambda _: known_artists_df,
        )
        return extraction.land("artist_enriched")

    assert not enrich(batch, batch | {"page_no": 1, "status": 500}).success
    assert not local_path(bronze_folder(warehouse, "artist_enriched")).exists()
    assert enrich(batch).success
    landed_df = spark.table(warehouse.sql_name("landed_artist_enriched"))
    assert_same_rows(
        landed_df.select("id", "genres", "year", "month", "day"),
        [("a", ["pop"], 2025, 6, 5)],
    )


def test_exception_in_one_resource_does_not_stop_others(spark, warehouse):
    pages_df = make_input_df(
        spark,
        "api_pages",
        page("search"),
        page("fan-out", resource="artist_albums", parent_id="a"),
    )
    report = ExtractionRun(
        warehouse, pages_df, UPLOAD_DATE, ["artist_albums", "tracks"]
    ).run()
    assert_same_rows(
        report.summary,
        [("artist_albums", 1, 0, 0, 0, False), ("tracks", 1, 0, 1, 0, True)],
    )
    assert "silver_artists has not been built" in report.failures[0]


def test_unknown_resources_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="podcasts"):
        ExtractionRun(
            warehouse, make_input_df(spark, "api_pages"), UPLOAD_DATE, ["podcasts"]
        )
