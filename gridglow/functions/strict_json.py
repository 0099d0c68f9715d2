"""Strict JSON parsing that rejects malformed records and avoids implicit type coercion.

Spark's reader ignores trailing content after the first value and coerces numbers to strings when
the schema asks for one. In a feed, that would let concatenated lines and mistyped fields through.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gridglow.functions.columns import ColumnLike, as_column

READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    # Variants are built recursively, so without a depth limit one line could overflow the stack.
    "maxNestingDepth": "1500",
}
# Unless this is enabled, a duplicate key anywhere inside a field makes the whole payload unparsable.
ALLOW_DUPLICATE_KEYS_KEY = "spark.sql.variant.allowDuplicateKeys"
# Types that any object or array can be cast to without traversing its nested values.
ANY_OBJECT = "struct<any: boolean>"
ANY_ARRAY = "array<boolean>"


def parse_with_sentinel(payload: ColumnLike, payload_schema: StructType) -> Column:
    """Parse a payload followed by a sentinel in an array; see :func:`unwrap_if_valid` for the result.

    The sentinel contains the payload's hash, so the payload cannot forge it. It is parsed as the
    second and final array element only if the payload is exactly one complete JSON value.
    """
    payload = as_column(payload)
    element_schema = StructType(
        [*payload_schema.fields, StructField("payload hash", VariantType())]
    )
    schema = (
        StructType()
        .add("elements", ArrayType(element_schema))
        .add("damage", StringType())
    )
    document = concat(
        lit('{"elements":['),
        payload,
        lit(',{"payload hash":'),
        xxhash64(payload).cast("string"),
        lit("}]}"),
    )
    return from_json(document, schema, READER_OPTIONS)


def unwrap_if_valid(parsed: ColumnLike, payload: ColumnLike) -> Column:
    """Return the fields from :func:`parse_with_sentinel`; null unless it parsed one whole object."""
    parsed = as_column(parsed)
    sentinel_hash = get(parsed["elements"], 1)["payload hash"].try_cast("long")
    is_valid = parsed["damage"].isNull() & (sentinel_hash == xxhash64(payload))
    return when(is_valid, get(parsed["elements"], 0))


def get_scalar_field(value: Column, name: str) -> Column:
    """Return a field of a variant, or null if the field is missing, an object or an array."""
    return _scalar_or_null(partial(try_variant_get, value, f"$.{name}"))


def is_object(value: Column) -> Column:
    return value.try_cast(ANY_OBJECT).isNotNull()


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is a 64-bit JSON integer, otherwise null."""
    return when(_scalar_type(value) == "BIGINT", value.try_cast("long"))


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(_scalar_type(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    type_name = substring_index(_scalar_type(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def _scalar_type(value: Column) -> Column:
    return schema_of_variant(_scalar_or_null(value.try_cast))


def _scalar_or_null(cast_to: Callable[[str], Column]) -> Column:
    # Copying a deeply nested value or inferring its schema would overflow the executor's stack.
    return when(
        cast_to(ANY_OBJECT).isNull() & cast_to(ANY_ARRAY).isNull(), cast_to("variant")
    )
