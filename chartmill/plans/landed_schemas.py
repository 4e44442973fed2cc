"""Schema inference for landed JSON, and detection of drift from the declared schemas.

The plans take rows of ``resource``, ``year``, ``month``, ``day`` and ``line``, and scan every line. If an object
has duplicate keys, the last value is used.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from chartmill.functions import json_text
from chartmill.schemas import RESOURCES, TABLE_SCHEMAS, UPLOAD_COLUMNS
from chartmill.session import create_literal_df, materialize, override_boolean_conf

# Maps patterns for Spark's variant type names to the corresponding column types.
_JSON_TYPE_NAMES = {
    "OBJECT": "struct",
    "ARRAY": "array",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    r"DOUBLE|DECIMAL\([0-9,]+\)": "double",
    "STRING|VARIANT|VOID": "string",
}


def _declared_fields(spark: SparkSession) -> DataFrame:
    fields = [
        (resource, field.name, field.dataType.simpleString())
        for resource in RESOURCES
        for field in StructType.fromDDL(TABLE_SCHEMAS[f"bronze_{resource}"])
    ]
    return create_literal_df(
        spark, fields, "resource string, field string, declared_type string"
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the line count and upload date range per resource, top-level field and JSON type.

    A field that the API removed or renamed appears as a date range that ends early. There are few distinct
    schemas, so lines are counted per schema before their fields are exploded.
    """
    schema_counts = lines.groupBy(
        "resource",
        "year",
        "month",
        "day",
        json_text.parse_member_types("line").alias("members"),
    ).count()
    deduplicated_members_sql = """filter(members, (entry, index) ->
        array_position(reverse(members.field), entry.field) = array_size(members) - index)"""
    fields = schema_counts.selectExpr("*", f"inline({deduplicated_members_sql})")
    typed_fields = fields.withColumn("json_type", json_text.json_type(col("mark")))
    upload_date_sql = "if(year BETWEEN 1 AND 9999, try_cast(format_string('%04d-%d-%d', year, month, day) AS date), NULL)"
    field_stats = typed_fields.groupBy("resource", "field", "json_type").agg(
        expr("sum(count) AS line_count"),
        expr(f"min({upload_date_sql}) AS first_upload"),
        expr(f"max({upload_date_sql}) AS last_upload"),
    )
    with_declared_type = field_stats.join(
        _declared_fields(lines.sparkSession), ["resource", "field"], "left"
    )
    return with_declared_type.selectExpr(
        *field_stats.columns, "declared_type IS NOT NULL AS in_schema"
    )


@contextmanager
def exact_variants(spark: SparkSession) -> Iterator[None]:
    """Allow duplicate keys in variants and disable shredding inference, which can store integers as decimals."""
    with (
        override_boolean_conf(spark, "spark.sql.variant.allowDuplicateKeys"),
        override_boolean_conf(spark, "spark.sql.variant.inferShreddingSchema", False),
    ):
        yield


def _parse_variant_records(lines: DataFrame) -> DataFrame:
    """Parse each line into a variant ``record`` column, which is null unless the line is exactly one JSON object."""
    record = when(
        json_text.parse_object_members("line").isNotNull(), try_parse_json("line")
    )
    return lines.withColumn("record", explode(array(record)))


def _observed_fields(lines: DataFrame) -> DataFrame:
    values = (
        _parse_variant_records(lines)
        .selectExpr(
            "resource",
            "explode(CAST(record AS map<string, variant>)) AS (field, value)",
        )
        .withColumn(
            "kind",
            regexp_extract(
                schema_of_variant("value"), "^(OBJECT|ARRAY|STRING|BOOLEAN|VOID)", 1
            ),
        )
        .selectExpr("*", "if(kind = 'STRING', string(value), NULL) AS text")
    )
    date_pattern = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    parsed_date = when(
        col("text").rlike(rf"{date_pattern}\z"), expr("try_cast(text AS date)")
    )
    parsed_timestamp = when(
        col("text").rlike(rf"{date_pattern}T"), expr("try_cast(text AS timestamp)")
    )
    type_stats = values.groupBy("resource", "field", "kind").agg(
        expr("schema_of_variant_agg(value) AS shape"),
        expr("count(*) AS lines"),
        expr("count_if(kind <> 'VOID') AS filled"),
        (count(parsed_date) == count("*")).alias("all_dates"),
        (count(parsed_timestamp) == count("*")).alias("all_moments"),
    )
    schema = col("shape")
    for pattern, replacement in _JSON_TYPE_NAMES.items():
        schema = regexp_replace(
            schema, rf"(?<=\A|: |ARRAY<|array<)(?:{pattern})(?=\z|[<>,])", replacement
        )
    type_name = (
        when(col("all_dates"), "date")
        .when(col("all_moments"), "timestamp")
        .otherwise(schema)
    )
    return (
        type_stats.withColumn("type", type_name)
        .groupBy("resource", "field")
        .agg(
            expr(
                "if(max(filled) = sum(filled), max_by(type, filled), 'string') AS inferred_type"
            ),
            expr("max(struct(filled, type)).type AS prevailing_type"),
            expr("sum(lines) AS line_count"),
            expr("sum(lines - filled) AS null_count"),
            expr("sum(filled) - max(filled) AS misfit_count"),
        )
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the full nested type of each resource's top-level fields and report it with the declared type.

    ``prevailing_type`` covers the values of the most frequent JSON type, and ``misfit_count`` counts the others.
    ``inferred_type`` covers all values; for mixed types or all-null fields it falls back to ``string``, which can
    hold any JSON value. Strings that are always ISO dates or timestamps are typed as such.
    """
    with exact_variants(lines.sparkSession):
        observed = materialize(_observed_fields(lines))
    return observed.join(
        _declared_fields(lines.sparkSession), ["resource", "field"], "left"
    )


def infer_record_schemas(lines: DataFrame) -> DataFrame:
    """Infer each resource's merged schema (``shape``), and count its objects (``row_count``) and ``other_lines``.

    Like ``parse_with_inferred_schema``, this plan must be built and executed inside ``exact_variants``.
    """
    return (
        _parse_variant_records(lines)
        .groupBy("resource")
        .agg(
            expr("schema_of_variant_agg(record) AS shape"),
            expr("count(record) AS row_count"),
            expr("count(*) - count(record) AS other_lines"),
        )
    )


def _to_storage_type(data_type: DataType) -> DataType:
    """Map an inferred type to the simplest column type that stores its values losslessly."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storage_type(data_type.elementType))
    if isinstance(data_type, StructType) and 0 < len(data_type) == len(
        {name.lower() for name in data_type.names if name}
    ):
        return StructType(
            [
                StructField(field.name, _to_storage_type(field.dataType))
                for field in data_type
            ]
        )
    # A mix of fractional and integer values is inferred with a precision of 20 or more.
    if isinstance(data_type, DecimalType) and data_type.precision <= 15:
        return DoubleType()
    return (
        data_type
        if isinstance(data_type, StringType | LongType | BooleanType)
        else VariantType()
    )


def parse_with_inferred_schema(lines: DataFrame, variant_schema: str) -> DataFrame:
    """Parse the lines that are JSON objects into one column per schema field, plus the upload date columns.

    Mixed-type fields at any depth are stored as variants, so no value is coerced or lost.
    Column names that are empty, reserved or duplicated (case-insensitively) get trailing underscores.
    """
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    fields = [
        StructField(field.name, _to_storage_type(field.dataType))
        for field in DataType.fromDDL(ddl)
    ]
    used_names = {"", "write", *UPLOAD_COLUMNS}
    column_names = []
    for name in (field.name for field in fields):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names.append(name)
    field_map = explode(array(col("record").cast("map<string, variant>")))
    records = (
        _parse_variant_records(lines)
        .where("record IS NOT NULL")
        .withColumn("members", field_map)
    )
    values = (col("members")[field.name].cast(field.dataType) for field in fields)
    return records.select(*values, *UPLOAD_COLUMNS).toDF(*column_names, *UPLOAD_COLUMNS)


def get_typed_field(df: DataFrame, path: str, data_type: str) -> Column:
    """Extract a nested field from ``parse_with_inferred_schema`` output; null if missing or on any type mismatch.

    ``data_type`` is ``string``, ``bigint``, ``boolean`` or an array of these. Strings and numbers are never coerced.
    """
    column, *nested_path = path.split(".")
    if column not in df.columns:
        return lit(None).cast(data_type)
    value = try_variant_get(
        to_variant_object(array(column)), ".".join(["$[0]", *nested_path]), "variant"
    )
    accepted_schemas = [data_type.upper(), re.sub(r"\w+>", "VOID>", data_type.upper())]
    return when(
        schema_of_variant(value).isin(accepted_schemas), value.try_cast(data_type)
    )
