"""Type-checked access to JSON stored as strings or variants.

Parsing a string with a schema is several times faster than going through a variant, but only a variant
preserves the type of every value. Strings are therefore parsed first, with variants as a fallback for edge cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_like,
    regexp_replace,
    rtrim,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITE_SPACE = " \t\r\n"
# Skips strings, punctuation and integers of up to 19 digits, then captures the next number of any other form.
_UP_TO_INEXACT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?![\d.eE]))*+)(-?\d[\d.eE+-]*+)'
)
_MAYBE_INEXACT = r"[:,\[]\s*+-?\d{1,19}+[\d.eE]"


def is_json_object(text: Column | str) -> Column:
    """Return true if the entire string is a single valid JSON object, and false or null otherwise.

    Spark stops parsing after the first value and would accept trailing content. To detect this, the string is
    parsed as ``[<text>,{"seal":<hash of the text>}]`` and is valid only if that sentinel is the second element.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"seal":'), sentinel.cast("string"), lit("}]")
    )
    second_element = get(
        from_json(wrapped_json, "array<struct<seal: bigint>>", _STANDARD_JSON), 1
    )
    return ltrim(text, lit(_JSON_WHITE_SPACE)).startswith("{") & (
        second_element["seal"] == sentinel
    )


def read_at(text: Column | str, keys: Sequence[str], sql_type: str) -> Column:
    """Extract the JSON value at the path ``keys``, or null on a type mismatch. ``string`` accepts any value."""
    schema = reduce(
        lambda inner, key: f"struct<{key}: {inner}>", reversed(keys), sql_type
    )
    return reduce(lambda parent, key: parent[key], keys, from_json(text, schema))


def quote_inexact_numbers(text: str) -> Column:
    """Quote the numbers in a valid JSON string that might not round-trip through a parser unchanged."""
    quoted = regexp_replace(text, _UP_TO_INEXACT_NUMBER, '$1"$2"')
    return when(regexp_like(text, lit(_MAYBE_INEXACT)), quoted).otherwise(col(text))


def to_json_line(record: Column | str, *columns: str) -> Column:
    """Serialize the given non-null columns as a JSON line, embedding the raw JSON verbatim under ``record``."""
    return concat(
        rtrim(to_json(struct(*columns)), lit("}")), lit(',"record":'), record, lit("}")
    )


def to_variant_schema(data_type: DataType) -> DataType:
    """Replace non-string leaf types with variants so that :func:`strict_cast` can validate them."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    return data_type if isinstance(data_type, StringType) else VariantType()


def strict_cast(column: Column, data_type: DataType) -> Column:
    """Cast a column of type ``to_variant_schema(data_type)`` to ``data_type`` without type coercion.

    Mismatched values become null: neither ``"7"`` nor ``7.5`` is accepted as a bigint.
    """
    if to_variant_schema(data_type) == data_type:
        return column
    if isinstance(data_type, StructType):
        fields = [
            strict_cast(column[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(column.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            column, lambda element: strict_cast(element, data_type.elementType)
        )
    return when(
        schema_of_variant(column) == data_type.simpleString().upper(),
        column.try_cast(data_type),
    )
