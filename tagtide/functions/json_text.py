"""Strict JSON parsing on top of `from_json`, and JSON serialization of topic messages.

Most inputs are parsed once, by `parse_envelope`. The few that have a parse error, or in which a number
may have lost precision, are reparsed by `parse_object_exact`.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
_WHITESPACE = " \t\r\n"
_INTEGER_PART_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"

# Randomized so that input cannot close its own envelope or spoof a quoted number.
_SENTINEL = f"k{secrets.token_hex(6)}"
# Group 2 is the next number with a fraction or an exponent; group 1 is everything before it.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,\]}])"
)


def once(value: Column) -> Column:
    """Wrap a value in a generator to evaluate it once per row. Catalyst would otherwise inline it into every filter."""
    return F.explode(F.array(value))


def with_parsed_column(
    df: DataFrame, parsed: Column, name: str, value: Column
) -> DataFrame:
    """Add `parsed` and a column derived from it. Both are computed in projections, as generators skip codegen."""
    return (
        df.withColumn("parsed", parsed)
        .withColumn(name, value)
        .withColumn(name, once(F.col(name)))
    )


def parse_envelope(text: Column, fields: str) -> Column:
    """Parse a JSON object with the given fields. Inspect the result with `envelope_body` and `has_parse_error`.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel, which is the second element only if the text is exactly one complete value.
    """
    # Parse failures throw exceptions, which is slow, so skip input that cannot be an object.
    may_be_object = text.endswith("}") | F.rtrim(text, F.lit(_WHITESPACE)).endswith("}")
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_fields = ", ".join(filter(None, [fields, f"{_SENTINEL}:boolean"]))
    schema = f"{_SENTINEL} array<struct<{element_fields}>>, complaint string"
    return F.from_json(F.when(may_be_object, wrapped), schema, _STRICT_JSON_OPTIONS)


def envelope_body(parsed: Column) -> Column:
    """Extract the object from an envelope with no parse error; null unless the input was one complete object."""
    elements = parsed[_SENTINEL]
    return F.when(F.get(elements, 1)[_SENTINEL], F.get(elements, 0))


def has_parse_error(parsed: Column) -> Column:
    """Return whether parsing hit a syntax error or a type mismatch; `from_json` does not distinguish them."""
    return parsed["complaint"].isNotNull()


def may_have_lost_precision(value: Column) -> Column:
    """Return whether a string field may hold a number that `from_json` converted through a double."""
    return value.contains(".") | value.contains("Infinity")


def parse_object_exact(
    text: Column, fields: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse the text and apply `extract` to its fields; null unless it is exactly one complete JSON object.

    A field of the wrong type becomes null without affecting the others: after a parse error the text is
    reparsed with no data fields, so that only a syntax error can fail.
    """

    def extract_if_valid(parsed: Column) -> Column:
        well_formed = ~has_parse_error(
            F.from_json(parsed["complaint"], "complaint string", _STRICT_JSON_OPTIONS)
        )
        return F.when(
            envelope_body(parsed).isNotNull() & well_formed,
            extract(envelope_body(parsed)),
        )

    return F.get(
        F.transform(F.array(parse_envelope(text, fields)), extract_if_valid), 0
    )


def quote_decimals(text: Column) -> Column:
    """Quote each number with a fraction or an exponent as a sentinel-prefixed string, to preserve its digits."""
    return F.regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_SENTINEL}$2"')


def unquote_decimals(value: Column) -> Column:
    """Undo `quote_decimals` in a parsed string, which may be a quoted number or the JSON text of a nested value."""
    return F.regexp_replace(value, f'"?{_SENTINEL}([^"]*)"?', "$1")


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer of at most 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def parse_integer_part(number: Column) -> Column:
    """Parse the integer part of a decimal string; null if it is not a number or exceeds 64 bits."""
    as_long = number.try_cast("long")
    return F.when(as_long.cast("string") == number, as_long).otherwise(
        F.regexp_extract(number, _INTEGER_PART_PATTERN, 1).try_cast("long")
    )


def to_message_json(timestamp: Column, hashtags: Column) -> Column:
    """Serialize a topic message as `{"timestamp": "<ms>" or null, "hashtags": [..]}`."""
    record = F.struct(
        timestamp.cast("string").alias("timestamp"), hashtags.alias("hashtags")
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
