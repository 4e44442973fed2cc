"""Command-line interface. Prints the job summary and exits with status 1 if the job failed."""

import argparse
import functools
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs import compaction, flows, refresh
from chartmill.jobs.bronze_tables import build_bronze_tables, publish_inferred_tables
from chartmill.jobs.charts import load_chart_folder
from chartmill.jobs.extract import CATALOG_RESOURCES, ExtractionRun
from chartmill.jobs.report import RunReport
from chartmill.jobs.tables import CHART_TABLE, count_rows, read_table, stream_table
from chartmill.operators.cleaning import union_sources
from chartmill.plans.models import ALL_MODELS
from chartmill.plans.streams import track_catalog
from chartmill.schemas import LINK_FIELD, RESOURCES, TABLE_SCHEMAS
from chartmill.session import build_session, create_literal_df
from chartmill.sources.api_pages import SEARCH_PAGE_CAP
from chartmill.sources.chart_files import stream_chart_folder
from chartmill.sources.snapshot import Snapshot
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.catalog import current_albums
from chartmill.streaming.charts import ingest_chart_files, monthly_totals, track_totals

Command = Callable[[Warehouse, argparse.Namespace], RunReport]

_OPTIONS = {
    "--pages": {"required": True, "help": "Parquet table of saved catalog responses"},
    "--charts": {"required": True, "help": "folder of chart CSV files"},
    "--resources": {
        "nargs": "+",
        "choices": RESOURCES,
        "default": CATALOG_RESOURCES,
        "help": "what to extract",
    },
    "--max-pages": {
        "type": int,
        "default": SEARCH_PAGE_CAP,
        "help": "pages that a search may read",
    },
    "--only": {
        "nargs": "*",
        "default": (),
        "metavar": "PATTERN",
        "help": "parts of the table names to rebuild",
    },
    "--no-checks": {
        "dest": "check",
        "action": "store_false",
        "help": "skip the data-quality rules",
    },
    "--strict": {"action": "store_true", "help": "fail on the first invalid line"},
    "--recursive": {
        "action": "store_true",
        "help": "also take the files in subfolders",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "compact the uploads before this date",
    },
    "--compacted-before": {
        "type": date.fromisoformat,
        "help": "read only the kept records of uploads before it",
    },
    "tables": {
        "nargs": "+",
        "choices": ALL_MODELS,
        "metavar": "TABLE",
        "help": "such as silver_artist_profiles",
    },
    "--run-id": {
        "help": "name of this run; repeating a run with its name appends nothing twice"
    },
}


def _pages(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(TABLE_SCHEMAS["api_pages"]).parquet(args.pages)


def _run_extract(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Extract records from saved catalog responses into the bronze layer."""
    pages_df = _pages(warehouse, args)
    return ExtractionRun(
        warehouse, pages_df, args.as_of, args.resources, args.run_id, args.max_pages
    ).run()


def _run_build_bronze(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Build typed bronze tables from the landed JSON and quarantine invalid lines."""
    count_dfs = (
        df.selectExpr(
            f"'{resource}' AS resource",
            "count(*) AS lines",
            "count_if(NOT is_valid) AS invalid_lines",
        )
        for resource, df in build_bronze_tables(warehouse, args.strict).items()
    )
    return RunReport(union_sources(count_dfs))


def _run_infer_bronze(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Build tables from the landed JSON with inferred schemas, including undeclared fields."""
    return publish_inferred_tables(warehouse)


def _run_compact_bronze(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Archive old bronze records that rebuilds no longer need."""
    return compaction.compact_bronze(warehouse, args.before)


def _run_load_charts(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Append all chart files in a folder to the chart table and report each file's status."""
    report_df = load_chart_folder(
        warehouse, args.charts, args.run_id, args.recursive
    ).report
    return RunReport(report_df.drop("file_id").orderBy("rows_loaded", "file_name"))


def _run_load_new_charts(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Append the chart files that this command has not yet ingested."""
    deliveries_df = stream_chart_folder(warehouse.spark, args.charts, args.recursive)
    charts_df = ingest_chart_files(warehouse, deliveries_df, CHART_TABLE)
    return RunReport(charts_df.selectExpr("count(*) AS stored_rows"))


def _run_catch_up(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Incrementally update the live album table and running totals from new bronze and chart rows."""
    read_stream = functools.partial(stream_table, warehouse)
    catalog_df = track_catalog(
        warehouse.read("silver_tracks"), warehouse.read("silver_artists")
    )
    tables = {
        "albums": current_albums(
            warehouse, read_stream("bronze_albums"), read_stream("bronze_artist_albums")
        ),
        "monthly totals": monthly_totals(warehouse, read_stream(CHART_TABLE)),
        "track totals": track_totals(warehouse, read_stream(CHART_TABLE), catalog_df),
    }
    return RunReport(
        create_literal_df(
            warehouse.spark,
            count_rows(tables).items(),
            "live_table string, row_count bigint",
        )
    )


def _run_refresh(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Rebuild all silver and gold tables and run the data-quality checks."""
    return refresh.refresh_all(warehouse, args.as_of, args.check)


def _run_rebuild(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Rebuild the tables matching the name patterns, continuing on failure."""
    return refresh.refresh_selected(warehouse, args.as_of, args.only)


def _run_build(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Build the named tables, even if they are not part of a regular refresh."""
    read = functools.partial(read_table, warehouse)
    if args.compacted_before:
        read = functools.partial(
            compaction.read_compacted, warehouse, args.compacted_before
        )
    counts = refresh.rebuild(warehouse, args.tables, args.as_of, read=read)
    return RunReport(
        create_literal_df(
            warehouse.spark, counts.items(), "table_name string, row_count bigint"
        )
    )


def _run_build_catalog(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Build the typed bronze tables and the downstream silver and gold catalog tables."""
    return flows.build_catalog(warehouse, args.as_of)


def _run_list_superseded(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Print the folders no longer referenced by any table, one per line, for external cleanup."""
    folders = warehouse.superseded_folders()
    print(*folders, sep="\n")
    return RunReport(
        create_literal_df(
            warehouse.spark, [(len(folders),)], "superseded_folders bigint"
        )
    )


def _run_quality_checks(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Run the data-quality rules on the stored tables."""
    return refresh.run_checks(warehouse).logged("checks")


def _run_publish_views(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Create or replace the serving views."""
    return refresh.publish_views(warehouse)


def _run_weekly(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Run the full weekly pipeline."""
    return flows.run_weekly_flow(
        warehouse,
        _pages(warehouse, args),
        args.charts,
        args.as_of,
        args.check,
        args.run_id,
    )


def _run_harvest(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Run the full catalog harvest."""
    return flows.run_full_harvest(
        warehouse, _pages(warehouse, args), args.as_of, args.run_id
    )


def _run_chart_update(warehouse: Warehouse, args: argparse.Namespace) -> RunReport:
    """Append the delivered charts and rebuild the streams table."""
    return flows.chart_update(warehouse, args.charts, args.as_of, args.run_id)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "extract": (_run_extract, ["--pages", "--resources", "--max-pages", "--run-id"]),
    "open-bronze": (_run_build_bronze, ["--strict"]),
    "infer-bronze": (_run_infer_bronze, []),
    "compact-bronze": (_run_compact_bronze, ["--before"]),
    "load-charts": (_run_load_charts, ["--charts", "--recursive", "--run-id"]),
    "load-new-charts": (_run_load_new_charts, ["--charts", "--recursive"]),
    "catch-up": (_run_catch_up, []),
    "refresh": (_run_refresh, ["--no-checks"]),
    "rebuild": (_run_rebuild, ["--only"]),
    "build": (_run_build, ["tables", "--compacted-before"]),
    "build-catalog": (_run_build_catalog, []),
    "superseded": (_run_list_superseded, []),
    "check": (_run_quality_checks, []),
    "publish-views": (_run_publish_views, []),
    "weekly": (_run_weekly, ["--pages", "--charts", "--no-checks", "--run-id"]),
    "harvest": (_run_harvest, ["--pages", "--run-id"]),
    "chart-update": (_run_chart_update, ["--charts", "--run-id"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartmill", description="Music catalog and chart analytics on Spark."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder of the stored tables, on shared storage",
    )
    parser.add_argument(
        "--history", help="snapshot folder with earlier bronze and chart rows"
    )
    parser.add_argument(
        "--namespace", default="chartmill", help="prefix of the catalog databases"
    )
    parser.add_argument(
        "--link-member",
        default=LINK_FIELD,
        help="member of external_urls with the public page",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    spark = spark or build_session()
    history = Snapshot(spark, args.history) if args.history else None
    report = args.command(
        Warehouse(spark, args.warehouse, args.namespace, history, args.link_member),
        args,
    )
    report.summary.show(100, truncate=False)
    return 0 if report.succeeded else 1
