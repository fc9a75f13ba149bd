"""Strict parsing of JSON strings whose values may be of any type."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it does not collide with any input, including adversarial input.
SENTINEL_KEY = f"~{secrets.token_hex(6)}"

# Maps Spark variant type names to JSON types. Integers wider than 64 bits are parsed as
# decimals, and any unlisted type is a number with a fraction or an exponent.
_JSON_TYPES = {
    "BIGINT": "integer",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
    **{f"DECIMAL({precision},0)": "integer" for precision in range(19, 39)},
}


def parse_with_sentinel(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` as the first element of a JSON array, followed by a sentinel object.

    ``from_json`` parses one value and ignores trailing content. The sentinel is the second element
    only if the text is exactly one value, which :func:`extract_complete_object` then checks.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(SENTINEL_KEY, BooleanType())])
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{SENTINEL_KEY}":true}}]')),
        ArrayType(schema),
        STRICT_JSON_OPTIONS,
    )


def extract_complete_object(parsed: Column) -> Column:
    """Return the object from :func:`parse_with_sentinel`, or null if the text was not exactly one object.

    Both uses of ``parsed`` are unconditional, so a projection or aggregate evaluates it only once.
    """
    return F.get(parsed, F.when(F.get(parsed, 1)[SENTINEL_KEY].isNotNull(), 0))


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON object, returning null for any other input."""
    return extract_complete_object(parse_with_sentinel(text, schema))


def is_single_json_value(text: Column) -> Column:
    """Return true if ``text`` is one complete JSON value with no trailing content, otherwise false or null."""
    with_sentinel = F.concat(F.lit("["), text, F.lit(f',"{SENTINEL_KEY}"]'))
    return (
        F.get(F.from_json(with_sentinel, "array<string>", STRICT_JSON_OPTIONS), 1)
        == SENTINEL_KEY
    )


def with_pushdown_barrier(parsed: Column) -> Column:
    """Block predicate pushdown so that Spark does not repeat an expensive parse in every filter on its result.

    Filters are pushed through a projection by inlining its expressions, but not through an explode.
    """
    return F.explode(F.array(parsed))


def with_json_members(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add a string-to-variant map of a JSON object's top-level members, or null for any other input."""
    parsed = parse_with_sentinel(F.col(json_col), MapType(StringType(), VariantType()))
    return df.withColumn(output_col, with_pushdown_barrier(parsed)).withColumn(
        output_col, extract_complete_object(F.col(output_col))
    )


def text_value(value: Column) -> Column:
    """Return the decoded string if the variant is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: integer, number, string, boolean, array, object or null."""
    type_map = F.str_to_map(
        F.lit(";".join(map("=".join, _JSON_TYPES.items()))), F.lit(";"), F.lit("=")
    )
    return F.coalesce(
        type_map[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number")
    )
