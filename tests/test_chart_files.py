"""Tests for parsing and loading chart CSV files. All file contents, including malformed ones, are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.jobs import charts, flows, refresh
from chartmill.jobs.tables import CHART_TABLE
from chartmill.plans.chart_history import tracks_by_kind
from chartmill.plans.silver import parse_chart_entries
from chartmill.schemas import CHART_COLUMNS
from chartmill.sources.archive import restore_chart_folder
from chartmill.sources.chart_files import (
    CSV_COLUMNS,
    FILED_CONTENTS,
    parse_chart_records,
    classify_files,
    read_chart_folder,
)
from chartmill.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_input_df,
    stopping_at,
    list_table_files,
    to_sorted_tuples,
)

JANUARY = "regional-fr-weekly-2026-01-08.csv"
FEBRUARY = "regional-fr-weekly-2026-02-05.csv"


def deliveries(spark, *files):
    """Build a chart_files DataFrame from (file_id, file_name, content) tuples, with arrival times in ID order."""
    rows = (
        {
            "file_id": file_id,
            "file_name": name,
            "content": content,
            "arrived_at": at(1 + file_id),
        }
        for file_id, name, content in files
    )
    return make_input_df(spark, "chart_files", *rows)


def parse_with_csv_module(content):
    lines = [
        line
        for line in io.StringIO(content.removeprefix("﻿"), newline="\n")
        if not line.startswith("#")
    ]
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    row_dicts = (
        dict(zip(header, record + [""] * len(header), strict=False))
        for record in records
    )
    return [[row.get(column, "") for column in CSV_COLUMNS] for row in row_dicts]


@st.composite
def csv_files(draw):
    cell_strategy = st.lists(
        st.sampled_from(["a", "1", " ", ",", '"', "\\", "\n", "\r\n", "é", "🎵"]),
        max_size=4,
    ).map("".join)
    header = draw(
        st.lists(st.sampled_from([*CSV_COLUMNS[:4], "Rank", "note"]), max_size=6)
    )
    buffer = io.StringIO(newline="")
    buffer.write(draw(st.sampled_from(["", "﻿", '﻿# a "note\n', "\n"])))
    quoting = draw(st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    line_ending = draw(st.sampled_from(["\n", "\r\n"]))
    records = draw(st.lists(st.lists(cell_strategy, max_size=7)))
    csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
        [header, *records]
    )
    return buffer.getvalue().removesuffix(draw(st.sampled_from(["", line_ending])))


def assert_matches_csv_module(spark, contents):
    parsed_df = parse_chart_records(
        deliveries(
            spark,
            *((file_id, JANUARY, content) for file_id, content in enumerate(contents)),
        ),
        ["file_id"],
    )
    expected = [
        (file_id, *cells)
        for file_id, content in enumerate(contents)
        for cells in parse_with_csv_module(content)
    ]
    assert_same_rows(parsed_df.select("file_id", *CSV_COLUMNS), expected)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(csv_files(), min_size=10, max_size=10))
def test_parser_matches_csv_module_on_generated_files(spark, contents):
    assert_matches_csv_module(spark, contents)


def test_parser_matches_csv_module_on_malformed_and_large_files(spark):
    bodies = [
        '1,12" single\n2,b',
        '1,"a"b\n2, "c"',
        '1,"never closed\n2,b',
        '1,"a\n#dropped\nb"',
        '""\n\n \n',
        "#1,a",
    ]
    bodies += ['1,"' + 'long ""cell"",\n' * 5_000 + '"', "1,a\n" * 5_000]
    assert_matches_csv_module(spark, ["", *(f"rank,uri\n{body}" for body in bodies)])


def test_classifies_files_by_name(spark):
    null_metadata = (None, None, None)
    cases = {
        "regional-fr-weekly-2024-01-04--2024-01-11.csv": (
            "accepted",
            "FR",
            "weekly",
            date(2024, 1, 4),
        ),
        "VIRAL-global-DAILY-2026-01-08.CSV copy.csv": (
            "accepted",
            "GLOBAL",
            "DAILY",
            date(2026, 1, 8),
        ),
        "regional-fr-weekly-2026-01-08.CSV": ("not_csv", *null_metadata),
        " regional-fr-weekly-2026-01-08.csv": ("bad_name", *null_metadata),
        "regional-fr-monthly-2026-01-08.csv": ("bad_name", *null_metadata),
        "regional-fr-weekly-2026-02-30.csv": ("bad_date", *null_metadata),
        "regional-fr-weekly-0000-01-01.csv": ("bad_date", *null_metadata),
    }
    names_df = deliveries(
        spark, *((file_id, name, "") for file_id, name in enumerate(cases))
    ).select("file_name")
    assert_same_rows(
        classify_files(names_df),
        [(name, *expected) for name, expected in cases.items()],
    )


def test_chart_entries_are_trimmed_and_cast(spark):
    entries_df = parse_chart_entries(
        deliveries(
            spark, (1, JANUARY, 'streams,uri,rank,source\n"1,234", a:b:c\xa0,n/a')
        )
    )
    chart_key = (date(2026, 1, 8), "FR", "weekly")
    assert_same_rows(
        entries_df,
        [(*chart_key, None, "a:b:c", "c", "", "", 1234, None, None, None, "")],
    )


def test_restore_preserves_duplicate_and_unsafe_file_names(spark, tmp_path):
    names = [
        JANUARY,
        JANUARY,
        f"{JANUARY} (1).csv",
        f"{JANUARY}:/../x.csv",
        f"{JANUARY}{'é' * 400}.csv",
        "..",
        "",
    ]
    archived_df = deliveries(
        spark, *((n, name, f"rank\n{n}") for n, name in enumerate(names))
    ).coalesce(1)
    restore_chart_folder(archived_df, tmp_path / "in box")
    assert_same_rows(read_chart_folder(spark, tmp_path / "in box"), archived_df)
    with pytest.raises(FileExistsError):
        restore_chart_folder(archived_df, tmp_path / "in box")


def test_restored_folder_has_one_plain_file_per_delivery_and_needs_no_file_listing(
    spark, tmp_path
):
    contents = [f"rank\r\n{n}" for n in range(300)] + [""]
    rows = (
        {"file_id": file_id, "file_name": JANUARY, "content": content}
        for file_id, content in enumerate(contents)
    )
    archived_df = make_input_df(spark, "chart_files", *rows)
    restore_chart_folder(archived_df, tmp_path / "box")
    entries = list((tmp_path / "box" / FILED_CONTENTS).rglob("*"))
    assert sorted(
        entry.read_bytes().decode() for entry in entries if entry.is_file()
    ) == sorted(contents)
    assert sum(entry.is_dir() for entry in entries) <= 64
    restored_df = read_chart_folder(spark, tmp_path / "box")
    assert not any(FILED_CONTENTS in path for path in restored_df.inputFiles())
    assert_same_rows(restored_df, archived_df)


def test_restore_round_trips_on_remote_storage(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.charts.link./store", tmp_path.as_uri()
    )
    archived_df = deliveries(
        spark, (1, JANUARY, "rank\n1"), (2, JANUARY, ""), (3, ".draft", "é\n")
    )
    restore_chart_folder(archived_df, "viewfs://charts/store/remote")
    restore_chart_folder(archived_df, tmp_path / "mounted")
    for name in ("remote", "mounted"):
        assert_same_rows(
            read_chart_folder(spark, f"viewfs://charts/store/{name}"), archived_df
        )


def test_restore_limits_directory_count_on_remote_storage(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shelves.link./store", tmp_path.as_uri()
    )
    rows = [
        {"file_id": n % 250, "file_name": f"{n}.csv", "content": f"rank\r\n{n % 290}"}
        for n in range(300)
    ]
    archived_df = make_input_df(spark, "chart_files", *rows, rows[0])
    restore_chart_folder(archived_df, "viewfs://shelves/store/box")
    contents_dir = tmp_path / "box" / FILED_CONTENTS
    assert sum(entry.is_dir() for entry in contents_dir.rglob("*")) <= 64
    assert len(list(contents_dir.rglob("part-*"))) == 301
    assert_same_rows(
        read_chart_folder(spark, "viewfs://shelves/store/box"), archived_df
    )


def test_folder_load_appends_unless_load_id_is_repeated(warehouse, tmp_path):
    for folder in (tmp_path / "missing", tmp_path):
        assert charts.load_chart_folder(warehouse, folder).row_count == 0
    assert tuple(warehouse.read(CHART_TABLE).columns) == CHART_COLUMNS

    (tmp_path / JANUARY).write_text("rank\n1\n2\n")
    (tmp_path / "notes.csv").write_text("rank\n3\n")
    loads = [
        charts.load_chart_folder(warehouse, tmp_path, load_id)
        for load_id in ("monday", "monday", None)
    ]
    assert [(load.row_count, load.rows.count()) for load in loads] == [(2, 2)] * 3
    assert to_sorted_tuples(loads[0].report, "file_name", "status") == [
        ("notes.csv", "bad_name"),
        (JANUARY, "loaded"),
    ]
    assert to_sorted_tuples(warehouse.read(CHART_TABLE), "rank") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_loads_chart_with_long_file_name_from_folder_and_archive(
    spark, warehouse, tmp_path
):
    name = f"regional-{'x' * 215}-weekly-2026-01-08.csv"
    (tmp_path / name).write_text("rank\n1\n2")
    restore_chart_folder(
        deliveries(spark, (1, name, "rank\n1\n2"), (2, name, "")), tmp_path / "restored"
    )
    assert len(name) == 246
    assert [
        charts.load_chart_folder(warehouse, folder).row_count
        for folder in (tmp_path, tmp_path / "restored")
    ] == [2, 2]


def test_load_reports_every_file_and_skips_subfolders_unless_recursive(
    warehouse, tmp_path
):
    viral_file = "VIRAL-be-daily-2026-01-09.csv"
    empty_file = "regional-ch-weekly-2026-01-08.csv"
    contents = {
        viral_file: "rank\n1\n1",
        JANUARY: "rank\n",
        empty_file: "",
        "empty.csv": "",
        "_notes.csv": "x",
        ".draft": "x",
    }
    input_dir = tmp_path / "in böx"
    (input_dir / "done").mkdir(parents=True)
    for name, content in (
        contents | {f"done/{FEBRUARY}": "rank\n7", "done/_log": "x"}
    ).items():
        (input_dir / name).write_text(content)

    def load_and_report(**options):
        result = charts.load_chart_folder(warehouse, input_dir, **options)
        return set(
            to_sorted_tuples(
                result.report, "file_name", "status", "chart_kind", "rows_loaded"
            )
        )

    top_level = {
        (viral_file, "loaded", "viral", 2),
        (JANUARY, "no_rows", "regional", 0),
        (empty_file, "no_rows", "regional", 0),
    }
    top_level |= {
        ("empty.csv", "bad_name", None, 0),
        ("_notes.csv", "bad_name", None, 0),
        (".draft", "not_csv", None, 0),
    }
    assert load_and_report() == top_level
    assert load_and_report(recursive=True) == top_level | {
        (FEBRUARY, "loaded", "regional", 1),
        ("_log", "not_csv", None, 0),
    }


def test_interrupted_update_resumes_on_later_date_and_next_update_loads_new_files(
    warehouse, tmp_path
):
    def run_update(day):
        flows.chart_update(warehouse, tmp_path, at(day).date())
        return to_sorted_tuples(warehouse.read("gold_track_streams"), "rank")

    refresh.rebuild(warehouse, ["silver_artists", "silver_tracks"], at(1).date())
    (tmp_path / JANUARY).write_text("rank\n1")
    with stopping_at(refresh, "rebuild"), pytest.raises(SimulatedCrash):
        run_update(12)
    assert run_update(13) == [(1,)]

    (tmp_path / "done").mkdir()
    (tmp_path / JANUARY).rename(tmp_path / "done" / JANUARY)
    (tmp_path / FEBRUARY).write_text("rank\n2")
    assert run_update(13) == [(1,), (2,)]


def test_lead_time_between_chart_kinds_is_unaffected_by_filters(spark):
    files_df = deliveries(
        spark,
        (1, "Viral-fr-daily-2026-01-02.csv", "rank,uri\n5,t\n6,"),
        (2, JANUARY, "rank,uri,streams\n3,t,10\n,u,"),
        (3, FEBRUARY, "rank,uri,streams\n2,t,20"),
        (4, "viral-be-daily-2026-01-02.csv", "rank,uri\n1,t"),
    )
    viral_row = ("viral", "FR", "t", 1, date(2026, 1, 2), date(2026, 1, 2), 5, None, 6)
    regional_rows = [
        ("regional", "FR", "t", 2, date(2026, 1, 8), date(2026, 2, 5), 2, 30, -6),
        (
            "regional",
            "FR",
            "u",
            1,
            date(2026, 1, 8),
            date(2026, 1, 8),
            None,
            None,
            None,
        ),
    ]
    assert_same_rows(
        tracks_by_kind(files_df, countries=["FR"]), [viral_row, *regional_rows]
    )
    assert_same_rows(tracks_by_kind(files_df, ["viral"], ["FR"]), [viral_row])


def test_merge_inserts_only_new_rows(spark, warehouse):
    warehouse.append(
        CHART_TABLE,
        parse_chart_entries(
            deliveries(spark, (1, JANUARY, "rank,streams\n1,\n1,\n2,5"))
        ),
    )
    files_df = deliveries(spark, (2, JANUARY, "rank,streams\n1,\n2,6\n2,6"))
    assert to_sorted_tuples(
        charts.merge_chart_lines(warehouse, files_df).rows, "rank", "streams"
    ) == [(2, 6)]
    assert charts.merge_chart_lines(warehouse, files_df).row_count == 0
    assert warehouse.read(CHART_TABLE).count() == 4


def test_merge_prunes_unrelated_date_partitions(spark, warehouse):
    charts.load_deliveries(
        warehouse, deliveries(spark, (1, JANUARY, "rank\n1"), (2, FEBRUARY, "rank\n1"))
    )
    (january_file,) = list_table_files(warehouse, CHART_TABLE, "chart_date=2026-01")
    # Corrupt the file so that any attempt to read it fails.
    january_file.write_text("no Parquet")
    assert (
        charts.merge_chart_lines(
            warehouse, deliveries(spark, (3, FEBRUARY, "rank\n1\n2"))
        ).row_count
        == 1
    )


def test_keeps_only_rows_from_latest_delivery_per_file_name(spark, warehouse):
    def load(load_id, *files):
        return to_sorted_tuples(
            charts.replace_redelivered(warehouse, deliveries(spark, *files), load_id),
            "file_id",
            "rank",
        )

    def list_february_files():
        return list_table_files(warehouse, charts.CURRENT_TABLE, "year_month=2026-02")

    initial_batch = (1, JANUARY, "rank\n1\n1"), (2, FEBRUARY, "rank\n2")
    assert load("first", *initial_batch) == [(1, 1), (1, 1), (2, 2)]
    february_files_before = list_february_files()
    with stopping_at(Warehouse, "append"), pytest.raises(SimulatedCrash):
        load("revised", (5, JANUARY, "rank\n5"))
    assert load("revised", (5, JANUARY, "rank\n5")) == [(2, 2), (5, 5)]
    assert list_february_files() == february_files_before != []
    assert load("first", *initial_batch) == [(2, 2), (5, 5)]
    assert load("withdrawn", (7, JANUARY, "rank\n")) == [(2, 2)]
    assert load("straggler", (6, JANUARY, "rank\n6")) == [(2, 2)]
