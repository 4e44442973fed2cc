"""Bronze layer: append-only JSON Lines files under ``bronze/<resource>/year=YYYY/month=MM/day=DD/``."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampType,
)

from chartmill import files
from chartmill.functions import json_text
from chartmill.operators.cleaning import union_sources
from chartmill.operators.skew import range_partition
from chartmill.schemas import (
    LINK_FIELD,
    RECORD_SCHEMAS,
    TABLE_SCHEMAS,
    UPLOAD_COLUMNS,
    UPLOAD_SCHEMA,
    get_landing_schema,
)
from chartmill.session import create_literal_df, get_shuffle_partitions
from chartmill.sources import staging
from chartmill.sources.warehouse import Warehouse


def bronze_folder(warehouse: Warehouse, resource: str) -> str:
    if resource not in RECORD_SCHEMAS:
        raise ValueError(
            f"unknown resource {resource!r}; choose from {', '.join(RECORD_SCHEMAS)}"
        )
    return f"{warehouse.root}/bronze/{resource}"


def uploaded_before(cutoff: date) -> Column:
    """Return a predicate for bronze rows uploaded before ``cutoff`` that allows partition pruning."""
    return expr(
        f"year < {cutoff.year} OR year = {cutoff.year} AND "
        f"(month < {cutoff.month} OR month = {cutoff.month} AND day < {cutoff.day})"
    )


def partition_by_upload_date(df: DataFrame) -> DataFrame:
    """Range-partition by upload date and zero-pad its columns. Small days produce one file, large days several."""
    partitioned_df = range_partition(
        df, UPLOAD_COLUMNS, get_shuffle_partitions(df.sparkSession)
    )
    formats = {"year": "%04d", "month": "%02d", "day": "%02d"}
    return partitioned_df.withColumns(
        {column: format_string(fmt, column) for column, fmt in formats.items()}
    )


def write_bronze(warehouse: Warehouse, resource: str, records: DataFrame) -> None:
    """Append typed records to bronze losslessly, partitioned by ``year``, ``month`` and ``day``."""
    writer = (
        partition_by_upload_date(records)
        .write.mode("append")
        .options(**json_text.WRITE_OPTIONS)
    )
    writer.partitionBy(*UPLOAD_COLUMNS).json(bronze_folder(warehouse, resource))


def _move_staged_files(
    spark: SparkSession, source_dir: str, target_dir: str, load_id: str
) -> None:
    """Move staged part files directly into a date partition directory. A retry moves any remaining files."""

    def move_file(name: str) -> None:
        files.move(
            spark,
            f"{source_dir}/{name}",
            f"{target_dir}/{load_id}.{name.split('.')[0]}.ndjson",
        )

    if part_files := [
        name
        for name in files.list_child_names(spark, source_dir)
        if name.startswith("part-")
    ]:
        files.make_folder(spark, target_dir)
        with ThreadPoolExecutor() as pool:
            list(pool.map(move_file, part_files))


def land_lines(
    warehouse: Warehouse,
    resource: str,
    lines: DataFrame,
    upload_date: date,
    load_id: str | None = None,
) -> int:
    """Append the JSON text in column ``line`` to the ``upload_date`` partition and return the line count.

    Idempotent for a given ``load_id``. Empty input adds nothing to bronze.
    """
    spark = warehouse.spark
    load_id = staging.resolve_load_id(load_id)
    target_dir = (
        f"{bronze_folder(warehouse, resource)}/{upload_date:year=%Y/month=%m/day=%d}"
    )
    staging_dir = warehouse.staging_folder(f"landed_{resource}", load_id)
    commit = staging.write_once(staging_dir, lines.select("line"), file_format="text")
    if commit.row_count:
        _move_staged_files(spark, commit.folder, target_dir, load_id)
    return commit.row_count


def has_landed_files(warehouse: Warehouse, resource: str) -> bool:
    names = files.list_child_names(warehouse.spark, bronze_folder(warehouse, resource))
    return any(name.startswith("year=") for name in names)


def landed_lines(warehouse: Warehouse, resource: str) -> DataFrame:
    """Read each non-blank landed ``line`` of a resource, with its upload date partition columns."""
    schema = f"line string, {UPLOAD_SCHEMA}"
    if not has_landed_files(warehouse, resource):
        return create_literal_df(warehouse.spark, [], schema)
    lines = warehouse.spark.read.schema(schema).text(
        bronze_folder(warehouse, resource), lineSep="\n"
    )
    return lines.where("trim(line) <> ''")


def _iter_string_fields(
    data_type: DataType, field_name: str = ""
) -> Iterator[tuple[str, bool]]:
    """Recursively yield ``(field_name, is_array)`` for each field serialized as a JSON string or string array."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_fields(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, StringType):
            yield field_name, True
        else:
            yield from _iter_string_fields(data_type.elementType)
    elif isinstance(data_type, StringType | DateType | TimestampType):
        yield field_name, False


def _has_string_type_mismatch(line: Column, schema: str) -> Column:
    """Check whether a string field holds a number, boolean or nested value, which Spark would silently coerce."""
    array_prefix = r'\[\s*+(?:(?:"(?:[^"\\]++|\\.)*+"|null)\s*+,\s*+)*+'
    string_fields = sorted(set(_iter_string_fields(StructType.fromDDL(schema))))
    field_prefixes = "|".join(
        rf'{name}"\s*+:\s*+{array_prefix if is_array else ""}'
        for name, is_array in string_fields
    )
    possible_mismatch = line.rlike(rf'"(?:{field_prefixes})[^"n\]]')
    # After nulling out all JSON strings, any string left in the parsed record was coerced from another type.
    reparsed = to_json(from_json(json_text.nullify_strings(line), schema))
    return when(
        possible_mismatch, json_text.nullify_strings(reparsed) != reparsed
    ).otherwise(False)


def parse_lines(
    lines: DataFrame, resource: str, strict: bool = False, link_member: str = LINK_FIELD
) -> DataFrame:
    """Parse each landed ``line`` into the resource's fields, adding ``invalid_line`` and ``is_valid``.

    A line is invalid if it is not exactly one JSON object, or if a value does not match its field's type.
    Invalid lines keep their raw text and have nulls in all fields. In strict mode they fail the job instead.
    All readers of landed files share this validation.
    """
    schema = get_landing_schema(resource, link_member)
    line = col("line")
    parsed = when(
        ~_has_string_type_mismatch(line, schema),
        json_text.parse_json_strict(line, f"struct<{schema}>"),
    )
    record = parsed.cast(f"struct<{RECORD_SCHEMAS[resource]}>")
    if strict:
        record = coalesce(
            record, raise_error(concat(lit(f"invalid {resource} line: "), line))
        )
    # The explode blocks predicate pushdown, which would make downstream filters parse each line again.
    return lines.withColumn("record", explode(array(record))).selectExpr(
        "record.*",
        *lines.drop("line").columns,
        "if(record IS NULL, line, NULL) AS invalid_line",
        "record IS NOT NULL AS is_valid",
    )


def parse_bronze(
    warehouse: Warehouse, resource: str, strict: bool = False
) -> DataFrame:
    """Apply ``parse_lines`` to all landed lines of a resource."""
    return parse_lines(
        landed_lines(warehouse, resource), resource, strict, warehouse.link_member
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("is_valid").drop("invalid_line", "is_valid")


def read_bronze(warehouse: Warehouse, resource: str, strict: bool = False) -> DataFrame:
    """Return the union of a resource's historical records and valid landed records. Both sources are optional.

    Invalid lines are dropped entirely. In strict mode they fail the job.
    """
    table = f"bronze_{resource}"
    history_df = warehouse.read_history(table)
    if not has_landed_files(warehouse, resource):
        return (
            create_literal_df(warehouse.spark, [], TABLE_SCHEMAS[table])
            if history_df is None
            else history_df
        )
    return union_sources(
        [history_df, filter_valid_rows(parse_bronze(warehouse, resource, strict))]
    )


def stream_bronze(warehouse: Warehouse, resource: str) -> DataFrame:
    """Stream the valid landed records of a resource, without the upload date columns."""
    partition_glob = f"{bronze_folder(warehouse, resource)}/year=*/month=*/day=*"
    lines = (
        files.create_stream_reader(warehouse.spark)
        .schema("line string")
        .text(partition_glob, lineSep="\n")
    )
    return filter_valid_rows(
        parse_lines(lines.select("line"), resource, link_member=warehouse.link_member)
    )


def register_landed_table(warehouse: Warehouse, resource: str) -> str:
    """Create or refresh the unvalidated external JSON table ``landed_<resource>`` and return its SQL name."""
    table = f"landed_{resource}"
    schema = f"{get_landing_schema(resource, warehouse.link_member)}, {UPLOAD_SCHEMA}"
    warehouse.register_json_folder(
        table, bronze_folder(warehouse, resource), schema, UPLOAD_COLUMNS
    )
    return warehouse.sql_name(table)
