"""Strict decoding of JSON records.

Spark's JSON parser is lenient in ways that would let bad data through: it coerces numbers and
objects to strings, accepts single quotes and ignores content after the first object. Here a
string is a valid record only if it is exactly one well-formed object, and a field of the wrong
JSON type is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from brickyield.schemas import LONG, STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(df: DataFrame, json_col: Column, schema: StructType) -> DataFrame:
    """Add the schema's fields, decoded from `json_col`, and the validity flag `is_record`.

    A field of variant type accepts any JSON value. Supports streaming DataFrames.
    """
    # The parser already nulls mistyped numbers and booleans. String fields are read as variants,
    # which preserve the original JSON type.
    string_fields = [field.name for field in schema if field.dataType == STRING]
    field_types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        string_fields, VariantType()
    )
    # Wrap the input in a two-element array so that it has to parse completely. The second element
    # is a sentinel holding the input's hash, so the input cannot forge it and close the array early.
    checksum = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    elements = from_json(
        wrapped_json,
        ArrayType(build_schema(**field_types, _seal=LONG)),
        _STRICT_JSON_OPTIONS,
    )
    record_array = transform(
        array(elements), lambda pair: _extract_single_object(pair, checksum)
    )
    # Unlike a projection, a generator is not inlined into later filters, so the JSON is parsed once.
    parsed_df = df.withColumn("_record", explode(record_array))

    fields = {name: col(f"_record.{name}") for name in schema.names}
    for name in string_fields:
        is_string = schema_of_variant(fields[name]) == "STRING"
        fields[name] = when(is_string, fields[name].cast("string"))
    return parsed_df.withColumns(
        {**fields, "is_record": col("_record").isNotNull()}
    ).drop("_record")


def decode_valid_records(
    df: DataFrame, json_col: Column, schema: StructType
) -> DataFrame:
    """Decode `json_col` and keep only the rows that hold a valid record."""
    return decode_json(df, json_col, schema).filter("is_record").drop("is_record")


def _extract_single_object(elements: Column, checksum: Column) -> Column:
    is_complete = (array_size(elements) == 2) & (get(elements, 1)["_seal"] == checksum)
    return when(is_complete, get(elements, 0))
