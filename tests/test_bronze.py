"""Tests for landed JSON files in the bronze layer. All corrupt lines are synthetic."""

import functools
import json
import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from chartmill import cli
from chartmill.jobs import compaction, flows, refresh
from chartmill.jobs.bronze_tables import (
    REJECTED_LINES_TABLE,
    build_bronze_tables,
    publish_inferred_tables,
)
from chartmill.jobs.tables import read_table, read_stored_rows
from chartmill.plans import landed_schemas
from chartmill.plans.models import SILVER_MODELS
from chartmill.queries import bronze as queries
from chartmill.queries import runs
from chartmill.queries.definitions import build_sql_definition
from chartmill.schemas import RECORD_SCHEMAS, TABLE_SCHEMAS
from chartmill.sources import bronze
from chartmill.sources.archive import archived_bronze_lines, restore_bronze_files
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import (
    add_snapshot_file,
    assert_same_rows,
    at,
    data_dir,
    connect_duckdb,
    local_path,
    read_rows,
    make_input_df,
    to_sorted_tuples,
)


def create_landed_lines(
    spark, lines, partition_dir="bronze/artist_enriched/year=2026/month=04/day=06"
):
    rows = (
        {"file_path": f"{partition_dir}/f.ndjson", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    )
    return make_input_df(spark, "landed_lines", *rows)


def parse_sample_lines():
    """Yield (resource, upload date, record) per non-blank sample line. The record is None unless it is a JSON object."""
    for row in read_rows(data_dir("sf0.1"), "landed_lines"):
        resource, *date_parts = re.match(
            r"bronze/(\w+)/year=(\d+)/month=(\d+)/day=(\d+)/", row["file_path"]
        ).groups()
        try:
            record = json.loads(row["line"])
        except ValueError:
            record = None
        if row["line"].strip(" "):
            yield resource, tuple(map(int, date_parts)), (
                record if isinstance(record, dict) else None
            )


def matches_data_type(value, data_type):
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            matches_data_type(value.get(field.name), field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_data_type(element, data_type.elementType) for element in value
        )
    return type(value) is {LongType: int, BooleanType: bool}.get(type(data_type), str)


def test_write_bronze_writes_json_lines_and_is_append_only(spark, warehouse):
    artists_df = make_input_df(
        spark,
        "bronze_artists",
        {"id": None, "name": "ça\n🎵", "images": [], "year": 2025, "month": 6},
    )
    bronze.write_bronze(warehouse, "artists", artists_df)
    (first_file,) = local_path(bronze.bronze_folder(warehouse, "artists")).glob(
        "year=2025/month=06/day=05/*.json"
    )
    assert first_file.read_text(encoding="utf-8") == (
        '{"id":null,"name":"ça\\n🎵","external_urls":null,"images":[],'
        '"_extraction_timestamp":"2026-01-05T06:00:00.000000+00:00","_extraction_date":"2026-01-05","_market":"FR"}\n'
    )
    bronze.write_bronze(warehouse, "artists", artists_df)
    assert first_file.exists()
    assert_same_rows(
        bronze.read_bronze(warehouse, "artists"), artists_df.union(artists_df)
    )


def test_read_bronze_returns_no_rows_for_resource_without_files(spark, warehouse):
    assert bronze.read_bronze(warehouse, "artist_albums").isEmpty()
    bronze.write_bronze(
        warehouse, "artist_albums", make_input_df(spark, "bronze_artist_albums")
    )
    assert bronze.read_bronze(warehouse, "artist_albums").isEmpty()


def test_invalid_lines_are_quarantined_with_raw_text(spark, warehouse):
    valid_lines = [
        "{}",
        '{"id": null}',
        r'{"name": "\"id\": 5", "genres": ["a", null]}',
        '{"extra": {"id": 5, "name": []}}',
    ]
    invalid_lines = [
        '{"id": "a"',
        '{"id": "a"} x',
        "[{}]",
        "null",
        "17",
        "\t",
        '{"popularity": "5"}',
        '{"popularity": 1.5}',
    ]
    invalid_lines += [
        '{"id": 5}',
        '{"images": [{"url": {}}]}',
        '{"genres": ["a", 1]}',
        '{"followers": []}',
    ]
    invalid_lines += [
        '{"images": [{"height": "tall"}]}',
        '{"_extraction_date": "soon"}',
        '{"_extraction_timestamp": 5}',
    ]
    unrelated_df = create_landed_lines(
        spark, ["{}"], "bronze/shows/year=2026/month=04/day=06"
    ).union(create_landed_lines(spark, ["{}"], "tmp"))
    restore_bronze_files(
        warehouse,
        create_landed_lines(spark, [*valid_lines, *invalid_lines, "", "  "]).union(
            unrelated_df
        ),
    )

    bronze_df = build_bronze_tables(warehouse)["artist_enriched"]
    assert bronze_df.where("is_valid").count() == len(valid_lines)
    assert to_sorted_tuples(
        bronze_df.where("NOT is_valid").select("id", "images").distinct()
    ) == [(None, None)]
    rejected_df = spark.table(warehouse.sql_name(REJECTED_LINES_TABLE))
    assert_same_rows(
        rejected_df, [("artist_enriched", 2026, 4, 6, line) for line in invalid_lines]
    )
    with pytest.raises(SparkRuntimeException, match="invalid artist_enriched line"):
        build_bronze_tables(warehouse, strict=True)


def test_typed_tables_match_python_reference(spark):
    schemas = {
        resource: StructType.fromDDL(schema)
        for resource, schema in RECORD_SCHEMAS.items()
    }
    expected = []
    for resource, date_parts, record in parse_sample_lines():
        if record is None or not matches_data_type(record, schemas[resource]):
            expected.append((resource, *date_parts, False, *[None] * 8))
            continue
        fields = {name: record.get(name) for name in schemas[resource].names}
        metrics = (
            fields.get("duration_ms"),
            fields.get("total_tracks"),
            (fields.get("items") or {}).get("total"),
        )
        metadata = datetime.fromisoformat(
            fields["_extraction_timestamp"]
        ), date.fromisoformat(fields["_extraction_date"])
        expected.append(
            (
                resource,
                *date_parts,
                True,
                fields["id"],
                fields["name"],
                *metrics,
                *metadata,
                fields["_market"],
            )
        )
    assert_same_rows(queries.read_bronze_files(spark, data_dir("sf0.1")), expected)


def test_schema_drift_matches_python_reference(spark):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    upload_dates = defaultdict(list)
    for resource, date_parts, record in parse_sample_lines():
        for field, value in (record or {}).items():
            upload_dates[resource, field, type_names.get(type(value), "number")].append(
                date(*date_parts)
            )
    declared_fields = {
        resource: StructType.fromDDL(TABLE_SCHEMAS[f"bronze_{resource}"]).names
        for resource in RECORD_SCHEMAS
    }
    expected = [
        (*key, len(dates), min(dates), max(dates), key[1] in declared_fields[key[0]])
        for key, dates in upload_dates.items()
    ]
    assert_same_rows(queries.bronze_schema_drift(spark, data_dir("sf0.1")), expected)


def test_schema_drift_uses_last_duplicate_key_and_ignores_invalid_dates(spark):
    partition_dir = "bronze/artists/year=2026/month=02/day=30"
    lines_df = create_landed_lines(
        spark, ['{"id": 1, "ID": "{", "id": "2", "": -1e3}', '{"cut": 1'], partition_dir
    )
    expected_fields = [
        ("id", "string", True),
        ("ID", "string", False),
        ("", "number", False),
    ]
    drift_df = landed_schemas.detect_schema_drift(archived_bronze_lines(lines_df))
    assert_same_rows(
        drift_df,
        [
            ("artists", field, json_type, 1, None, None, is_declared)
            for field, json_type, is_declared in expected_fields
        ],
    )


MIXED_LINES = [
    json.dumps(
        {
            "n": 1,
            "mixed": 1,
            "since": "2026-01-02",
            "nested": {"a b": [{"STRING": 1}], "none": None},
            "empty": [],
        }
    ),
    json.dumps(
        {
            "n": 1.5,
            "mixed": "one",
            "at": "2026-01-02T03:04:05+00:00",
            "nested": {"flag": True},
            "since": None,
        }
    ),
    '{"mixed": "first", "mixed": 2}',
    "17",
    '{"cut": ',
    '{"left": 1} over',
]


def test_schema_inference_scans_all_objects_and_reports_dominant_types_and_mismatches(
    spark,
):
    fields_df = landed_schemas.infer_field_types(
        archived_bronze_lines(create_landed_lines(spark, MIXED_LINES))
    )
    nested_type = (
        "struct<`a b`: array<struct<STRING: bigint>>, flag: boolean, none: string>"
    )
    assert to_sorted_tuples(
        fields_df,
        "field",
        "inferred_type",
        "prevailing_type",
        "line_count",
        "null_count",
        "misfit_count",
    ) == [
        ("at", "timestamp", "timestamp", 1, 0, 0),
        ("empty", "array<string>", "array<string>", 1, 0, 0),
        ("mixed", "string", "bigint", 3, 0, 1),
        ("n", "double", "double", 2, 0, 0),
        ("nested", nested_type, nested_type, 2, 0, 0),
        ("since", "date", "date", 2, 1, 0),
    ]


def test_dominant_types_in_sample_are_robust_to_rare_type_mismatches(spark):
    fields_df = queries.infer_bronze_schemas(spark, data_dir("sf0.1")).where(
        "misfit_count > 0"
    )
    dominant_types = set(to_sorted_tuples(fields_df, "field", "prevailing_type"))
    assert dominant_types >= {
        ("duration_ms", "bigint"),
        ("total_tracks", "bigint"),
        ("popularity", "bigint"),
        ("public", "boolean"),
    }


def test_inferred_tables_are_lossless_and_support_schema_evolution(spark, warehouse):
    restore_bronze_files(warehouse, create_landed_lines(spark, MIXED_LINES))
    assert_same_rows(
        publish_inferred_tables(warehouse).summary, [("artist_enriched", 3, 3)]
    )
    table_name = warehouse.sql_name("inferred_artist_enriched")
    inferred_df = spark.table(table_name).selectExpr(
        "to_json(n)", "to_json(mixed)", "since", "nested.flag", "nested.`a b`", "day"
    )
    assert_same_rows(
        inferred_df,
        [
            ("1", "1", "2026-01-02", None, [(1,)], 6),
            ("1.5", '"one"', None, True, None, 6),
            (None, "2", None, None, None, 6),
        ],
    )

    edge_case_record = {
        "year": 1999,
        "N": 0.25,
        "": {},
        "a.b`": {"x": 1, "X": 2},
        "OBJECT<": "text",
    }
    bronze.land_lines(
        warehouse,
        "artist_enriched",
        create_landed_lines(spark, [json.dumps(edge_case_record)]),
        date(2026, 4, 7),
    )
    assert (
        cli.main(
            f"--warehouse {warehouse.root} --namespace {warehouse.namespace} infer-bronze".split(),
            spark,
        )
        == 0
    )
    evolved_df = (
        spark.table(table_name)
        .where("day = 7")
        .selectExpr("year", "year_", "N", "to_json(_)", "to_json(`a.b```)", "`OBJECT<`")
    )
    assert_same_rows(evolved_df, [(2026, 1999, 0.25, "{}", '{"X":2,"x":1}', "text")])


def test_published_fields_are_null_on_any_type_mismatch(spark, tmp_path):
    records = [
        {
            "id": "a",
            "genres": ["x", None, "x"],
            "popularity": 5,
            "followers": {"total": 7},
            "available_markets": [],
        },
        {
            "id": 5,
            "genres": ["x", 1],
            "popularity": "5",
            "followers": {"total": 1.5},
            "tracks": {"total": 2**63},
        },
        {
            "genres": "x",
            "popularity": 5.0,
            "followers": 3,
            "tracks": {"total": -1},
            "available_markets": [None],
        },
    ]
    add_snapshot_file(
        tmp_path,
        "landed_lines",
        create_landed_lines(spark, map(json.dumps, records)).toArrow().to_pylist(),
    )
    assert_same_rows(
        queries.publish_inferred_bronze(spark, str(tmp_path)).drop(
            "resource", "year", "month", "day"
        ),
        [
            ("a", [], ["x", None, "x"], 5, 7, None),
            (None,) * 6,
            (None, [None], None, None, None, -1),
        ],
    )


def test_published_sample_fields_match_python_reference(spark):
    string_array_type = ArrayType(StringType())
    field_types = {
        "id": StringType(),
        "available_markets": string_array_type,
        "genres": string_array_type,
        "popularity": LongType(),
    }
    field_types |= {"followers.total": LongType(), "tracks.total": LongType()}

    def get_typed_value(record, path):
        for name in path.split("."):
            record = record.get(name) if isinstance(record, dict) else None
        return record if matches_data_type(record, field_types[path]) else None

    parsed_records = [
        (resource, date_parts, record)
        for resource, date_parts, record in parse_sample_lines()
        if record is not None
    ]
    expected = [
        (
            resource,
            *date_parts,
            *(get_typed_value(record, path) for path in field_types),
        )
        for resource, date_parts, record in parsed_records
    ]
    assert_same_rows(
        queries.publish_inferred_bronze(spark, data_dir("sf0.1")), expected
    )


def make_track_line(day, **overrides):
    metadata = (
        {
            "_extraction_timestamp": at(day).isoformat(),
            "_extraction_date": str(at(day).date()),
        }
        if day
        else {}
    )
    return json.dumps(
        {"id": "t", "name": "Good", "duration_ms": 1} | metadata | overrides
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda warehouse, run_date: refresh.refresh_selected(
            warehouse, run_date, ["silver_tracks"]
        ),
        flows.build_catalog,
    ],
)
def test_invalid_lines_are_excluded_from_models_and_reported(spark, job):
    lines = [
        make_track_line(1, external_urls={"site": "link", "web": 5}),
        make_track_line(2, duration_ms="1000"),
    ]
    lines += [
        make_track_line(3, id=5, name={"x": 1}),
        make_track_line(None, name="Undated"),
        make_track_line(None, id="u"),
    ]
    warehouse = Warehouse.scratch(spark, link_member="site")
    restore_bronze_files(
        warehouse,
        create_landed_lines(spark, lines, "bronze/tracks/year=2026/month=04/day=06"),
    )
    report = job(warehouse, at(9).date())
    assert report.succeeded and report.warnings == [
        "tracks: 2 invalid lines were left out"
    ]
    tracks = to_sorted_tuples(
        spark.table(warehouse.sql_name("silver_tracks")),
        "id",
        "name",
        "duration_ms",
        "web_url",
    )
    assert tracks == [("t", "Good", 1, "link"), ("u", "Good", 1, None)]
    assert read_stored_rows(warehouse, "bronze_tracks").count() == 5


def test_catalog_from_files_matches_silver_sql_over_valid_lines(spark, tmp_path):
    schemas = {
        resource: StructType.fromDDL(schema)
        for resource, schema in RECORD_SCHEMAS.items()
    }
    valid_records = {resource: [] for resource in schemas}
    for resource, _, record in parse_sample_lines():
        if record is not None and matches_data_type(record, schemas[resource]):
            extracted_at = datetime.fromisoformat(record["_extraction_timestamp"])
            valid_records[resource].append(
                record
                | {
                    "_extraction_timestamp": extracted_at,
                    "_extraction_date": extracted_at.date(),
                }
            )
    for resource, rows in valid_records.items():
        add_snapshot_file(tmp_path, f"bronze_{resource}", rows)
    catalog_df = runs.build_catalog_from_files(spark, data_dir("sf0.1"))
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS table_name, * FROM ({build_sql_definition(name)})"
        for name in SILVER_MODELS
    )
    assert_same_rows(
        catalog_df,
        connect_duckdb(tmp_path)
        .sql(f"SELECT {', '.join(catalog_df.columns)} FROM ({union_sql})")
        .to_arrow_table(),
    )


def test_compaction_preserves_bronze_records_and_silver_output(spark, tmp_path):
    write_edge_case_snapshot(tmp_path)
    warehouse = Warehouse.scratch(spark, Snapshot(spark, str(tmp_path)))
    cutoff = date(2026, 3, 1)
    assert (
        compaction.compact_bronze(warehouse, cutoff)
        .summary.where("rows_archived > 0")
        .count()
        > 0
    )
    tracks_df = bronze.read_bronze(warehouse, "tracks")
    assert_same_rows(
        warehouse.read("bronze_tracks_compacted").select(*tracks_df.columns), tracks_df
    )
    for model in SILVER_MODELS.values():
        silver_df = model.rows(
            functools.partial(compaction.read_compacted, warehouse, cutoff), cutoff
        )
        assert_same_rows(
            silver_df, model.rows(functools.partial(read_table, warehouse), cutoff)
        )


def test_inferred_sample_types_match_declared_schema(spark):
    fields_df = queries.infer_bronze_schemas(spark, data_dir("sf0.01")).where(
        "resource = 'tracks'"
    )
    types_by_field = {
        field: type_pair
        for field, *type_pair in to_sorted_tuples(
            fields_df, "field", "replace(inferred_type, ' ')", "declared_type"
        )
    }
    for field in (
        "id",
        "explicit",
        "artists",
        "external_urls",
        "_extraction_timestamp",
        "_extraction_date",
    ):
        assert types_by_field[field][0] == types_by_field[field][1]
    assert types_by_field["available_markets"] == ["array<string>", None]
