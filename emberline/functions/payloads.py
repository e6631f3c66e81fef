"""Parse loosely typed JSON messages. Fields are parsed independently, so a malformed field never affects the others."""

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    lower,
    make_valid_utf8,
    replace,
    rpad,
    schema_of_variant,
    split_part,
    substring_index,
    to_json,
    transform,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from emberline.functions.columns import ColumnOrName, as_column, or_default, record
from emberline.functions.numbers import (
    SCIENTIFIC_DECIMAL,
    finite_or_null,
    full_match_or_null,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


class FieldReader(NamedTuple):
    """Conversion of a field that may hold any JSON value to the target ``type``.

    Parsing as a variant distinguishes strings from numbers and explicit nulls from missing fields. Parsing as a
    string yields only the raw text, which is cheaper and sufficient for numbers and booleans.
    """

    type: DataType
    parsed_as: DataType
    read: Callable[[Column], Column]


def _cast_if_json_type(field: Column, type_name: str) -> Column:
    return when(schema_of_variant(field) == type_name, field.try_cast(type_name))


def _nullable_text(field: Column) -> Column:
    return coalesce(
        _cast_if_json_type(field, "STRING"), when(~is_variant_null(field), "")
    )


def _parse_finite_double(spelling: Column) -> Column:
    return finite_or_null(
        full_match_or_null(trim(spelling), SCIENTIFIC_DECIMAL).try_cast("double")
    )


def _parse_truncated_integer(spelling: Column) -> Column:
    """Truncate the digits at the exponent-adjusted decimal point, since a cast could round a long fraction up."""
    normalized = lower(trim(spelling))
    magnitude = F.abs(_parse_finite_double(spelling))
    mantissa = substring_index(normalized, "e", 1)
    exponent = or_default(split_part(normalized, lit("e"), lit(2)).try_cast("int"), 0)
    integer_part = rpad(
        replace(mantissa, lit(".")),
        length(substring_index(mantissa, ".", 1)) + exponent,
        "0",
    )
    truncated = when(magnitude.between(1, 1e19), integer_part.try_cast("bigint"))
    return coalesce(spelling.try_cast("bigint"), truncated, when(magnitude <= 1, 0))


# Read a JSON string or a JSON integer respectively; any other value gives null.
TEXT = FieldReader(
    StringType(), VariantType(), lambda field: _cast_if_json_type(field, "STRING")
)
STRICT_INTEGER = FieldReader(
    LongType(), VariantType(), lambda field: _cast_if_json_type(field, "BIGINT")
)
# Read a JSON string; an explicit null gives null, and anything else gives an empty string.
NULLABLE_TEXT = FieldReader(StringType(), VariantType(), _nullable_text)
# Read a JSON array as strings; any other value gives null.
TEXT_LIST = FieldReader(
    ArrayType(StringType()),
    VariantType(),
    lambda field: field.try_cast("array<string>"),
)
# Read a number or numeric string, truncating toward zero for integers; invalid or out-of-range values give null.
INTEGER = FieldReader(LongType(), StringType(), _parse_truncated_integer)
DOUBLE = FieldReader(DoubleType(), StringType(), _parse_finite_double)
# Read true or 1 as true, including as case-insensitive strings; a missing or null field gives null.
BOOLEAN = FieldReader(
    BooleanType(), StringType(), lambda spelling: lower(spelling).isin("true", "1")
)


def text_with_default(default: str) -> FieldReader:
    """Return a reader like ``TEXT`` that uses ``default`` for a missing field."""
    return TEXT._replace(
        read=lambda field: when(field.isNull(), default).otherwise(TEXT.read(field))
    )


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(payload).cast("string"))


def decode_utf8_lossy(payload: ColumnOrName) -> Column:
    """Decode JSON bytes as UTF-8, dropping invalid bytes.

    Replacement characters already in the payload are JSON-escaped first so that they are preserved.
    """
    replacement_char = lit(_REPLACEMENT_CHARACTER)
    escaped = replace(
        as_column(payload).cast("string"), replacement_char, lit("\\ufffd")
    )
    return replace(make_valid_utf8(escaped), replacement_char, lit(""))


def may_contain_word(payload: ColumnOrName, word: str) -> Column:
    """Check whether raw JSON may contain this ASCII word as a literal or escaped string, with no false negatives.

    This prefilter avoids parsing most messages that a filter would drop (Palkar et al., "Filter Before You Parse", 2018).
    """
    raw = as_column(payload).cast("string")
    return raw.contains(f'{word}"') | raw.contains("\\u00")


def json_decode(text: ColumnOrName, readers: Mapping[str, FieldReader]) -> Column:
    """Parse the named top-level fields into a struct in one pass; return null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an array followed by a sentinel
    element forces it to read to the end. The sentinel has a random field name, so payloads cannot forge it.
    """
    sentinel = uuid.uuid4().hex
    schema = StructType(
        [StructField(name, reader.parsed_as) for name, reader in readers.items()]
    )
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel}":true}}]'))
    parsed = from_json(
        wrapped, ArrayType(schema.add(sentinel, BooleanType())), _STRICT_JSON
    )

    # Apply each reader once to an array of its fields, so that wide records do not inflate the query plan.
    fields_by_reader = {
        reader: [name for name in readers if readers[name] == reader]
        for reader in readers.values()
    }

    def apply_readers(elements: Column) -> Column:
        raw_record = get(elements, 0)
        raw_arrays = {
            reader: array([raw_record[name] for name in names])
            for reader, names in fields_by_reader.items()
        }
        typed_arrays = {
            names[0]: transform(raw_arrays[reader], reader.read)
            for reader, names in fields_by_reader.items()
        }
        return when(
            get(elements, 1)[sentinel] & raw_record.isNotNull(), record(**typed_arrays)
        )

    def unpack_fields(typed_arrays: Column) -> Column:
        values = {
            name: typed_arrays[fields_by_reader[reader][0]][
                fields_by_reader[reader].index(name)
            ]
            for name, reader in readers.items()
        }
        return when(typed_arrays.isNotNull(), record(**values))

    # The lambdas bind intermediate results and prevent wide records from generating a method too large to JIT-compile.
    return transform(transform(array(parsed), apply_readers), unpack_fields)[0]


def json_encode(record: Column) -> Column:
    """Serialize a struct to UTF-8 JSON bytes, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")
