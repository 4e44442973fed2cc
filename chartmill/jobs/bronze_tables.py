"""Build columnar tables from landed JSON, using declared schemas (quarantining invalid lines) or inferred ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chartmill.jobs.report import RunReport, noting_failure
from chartmill.jobs.tables import count_rows
from chartmill.operators.cleaning import union_sources
from chartmill.plans import landed_schemas
from chartmill.schemas import RESOURCES
from chartmill.session import run_in_parallel, create_literal_df
from chartmill.sources.bronze import has_landed_files, landed_lines, parse_bronze
from chartmill.sources.warehouse import Warehouse

REJECTED_LINES_TABLE = "bronze_rejected_lines"


def build_bronze_tables(
    warehouse: Warehouse, strict: bool = False, errors: list[str] | None = None
) -> dict[str, DataFrame]:
    """Create or replace ``bronze_<resource>`` for every resource, and return the tables keyed by resource.

    Each file is parsed once. Invalid lines are quarantined with their raw text in the ``is_valid=false``
    partition and exposed by the ``bronze_rejected_lines`` view. In strict mode the first invalid line fails
    the job. If ``errors`` is given, build failures are appended to it and the failed tables are skipped.
    """

    def build_table(resource: str) -> DataFrame | None:
        with noting_failure(f"building bronze_{resource}", errors):
            warehouse.replace(
                f"bronze_{resource}",
                parse_bronze(warehouse, resource, strict),
                ["is_valid"],
            )
            return warehouse.read(f"bronze_{resource}")
        return None

    results = zip(
        RESOURCES, run_in_parallel(warehouse.spark, build_table, RESOURCES), strict=True
    )
    tables = {resource: df for resource, df in results if df is not None}
    queries = [
        f"SELECT '{resource}' AS resource, year, month, day, invalid_line AS line "
        f"FROM {warehouse.sql_name(f'bronze_{resource}')} WHERE NOT is_valid"
        for resource in tables
    ]
    if queries:
        warehouse.create_view(
            REJECTED_LINES_TABLE,
            " UNION ALL ".join(queries),
            "Landed lines that fit no schema.",
        )
    return tables


def count_rejected_lines(warehouse: Warehouse) -> dict[str, int]:
    """Count the invalid lines for each resource that has landed files."""
    resources = (
        resource for resource in RESOURCES if has_landed_files(warehouse, resource)
    )
    return count_rows(
        {
            resource: parse_bronze(warehouse, resource).where("NOT is_valid")
            for resource in resources
        }
    )


def format_rejection_warnings(counts: Mapping[str, int]) -> list[str]:
    return [
        f"{resource}: {count} invalid lines were left out"
        for resource, count in counts.items()
        if count
    ]


def publish_inferred_tables(warehouse: Warehouse) -> RunReport:
    """Create or replace ``inferred_<resource>`` with every field found in the resource's landed JSON.

    One pass infers the schemas and a second writes the rows; see ``landed_schemas.parse_with_inferred_schema``.
    The summary reports each resource's ``row_count`` and ``other_lines`` (lines that are not JSON objects).
    """
    spark = warehouse.spark
    raw_dfs = {resource: landed_lines(warehouse, resource) for resource in RESOURCES}

    def publish_table(resource: str, schema: str) -> None:
        warehouse.replace(
            f"inferred_{resource}",
            landed_schemas.parse_with_inferred_schema(raw_dfs[resource], schema),
        )

    with landed_schemas.exact_variants(spark):
        tagged_df = union_sources(
            df.withColumn("resource", lit(resource)) for resource, df in raw_dfs.items()
        )
        schemas = landed_schemas.infer_record_schemas(tagged_df).collect()
        run_in_parallel(
            spark,
            lambda row: publish_table(row.resource, row.shape),
            [row for row in schemas if row.row_count],
        )
    counts = [(row.resource, row.row_count, row.other_lines) for row in schemas]
    summary_df = create_literal_df(
        spark, counts, "resource string, row_count bigint, other_lines bigint"
    )
    warnings = [
        f"{resource}: {invalid_count} lines are no JSON objects"
        for resource, _, invalid_count in counts
        if invalid_count
    ]
    return RunReport(summary_df, warnings=warnings).logged("publishing inferred tables")
