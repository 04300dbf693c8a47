"""Decoding of one gateway log line (a JSON object) into typed fields.

The source writes numbers loosely: integers, fractions, quoted numbers, nulls or
nothing at all.  Every field is therefore read as text first and converted with
lenient rules, so that one odd value makes one reject rather than a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "webaccess"
"""Lines are kept when this text occurs anywhere in them, case-sensitively."""

STRING_FIELDS = [
    "app_type",
    "host",
    "method",
    "path",
    "referer",
    "remote_ip",
    "topic",
    "trace_id",
    "type",
    "uri",
    "user_agent",
]
INT_FIELDS = ["bytes_in", "bytes_out", "latency", "response_code", "status"]
BIGINT_FIELDS = ["user_id"]
TIME_FIELD = "time"

CORRUPT = "_corrupt_record"

RAW_FIELDS = STRING_FIELDS + INT_FIELDS + BIGINT_FIELDS + [TIME_FIELD]
RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
    + [T.StructField(CORRUPT, T.StringType())]
)
"""All wanted keys as text; keys not listed (latency_human, level, msg, extras) are ignored."""

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

JSON_WHITESPACE = " \t\r\n"
FRACTION_USER_ID = r'("user_id"\s*:\s*)(-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}])'

BARE = "\ufdd0"
"""Put before numbers, ``true`` and ``false`` by ``bare_marked``.  Unicode reserves this character for such
internal use; texts do not exchange it."""
_BARE_VALUE = r'\G((?:[^"\-0-9tf]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+|true|false)'
_NOT_A_VALUE = BARE + r'(?!(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)"[ \t\r\n]*[,}\]])'
_STRING = "\ufdd1"
_STRING_VALUE = r'\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+)"((?:[^"\\]++|\\.)*+)"'
_NESTED_BARE = f'"{BARE}([^"]*)"'

REASONS = ["malformed_json", "missing_time", "empty_time", "bad_number"]
"""Reject reasons, in the order they are tested; a line gets the first that applies."""


def has_marker(value: Column) -> Column:
    return value.contains(MARKER)


def parse_raw(value: Column) -> Column:
    """from_json into RAW_SCHEMA: a struct of texts plus the corrupt-record slot.

    A user id written with a fraction or exponent is quoted first: the parser would read
    it as a double, which is not exact above 2**53."""
    quoted = F.regexp_replace(value, FRACTION_USER_ID, '$1"$2"')
    exact = F.when(value.rlike(FRACTION_USER_ID), quoted).otherwise(value)
    return F.from_json(exact, RAW_SCHEMA, JSON_OPTIONS)


def is_single_object(value: Column, corrupt: Column) -> Column:
    """True when the line is exactly one JSON object: the parser accepted it, the
    trimmed text is enclosed in braces, and, read as the only element of an array, it
    makes an array of length one (the parser alone stops after a first object, so
    ``{..} {..}`` and ``{..}x`` would pass)."""
    enclosed = value.startswith("{") & value.endswith("}")
    trimmed = F.when(enclosed, value).otherwise(F.trim(value, F.lit(JSON_WHITESPACE)))
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    # Only lines with a closing brace before their end can hold a second value.
    suspect = F.instr(trimmed, "}") < F.length(trimmed)
    return (
        value.isNotNull()
        & corrupt.isNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & F.when(suspect, F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))
    )


def lenient_number(text: Column, target: str) -> Column:
    """Text to ``int`` or ``bigint``: null gives 0, fractions truncate toward zero,
    quoted numbers parse; anything else (or an overflow) gives null.  Plain integers,
    by far the most common, take a direct cast; only the rest go through a decimal."""
    whole = text.try_cast(target)
    exact = text.try_cast(T.DecimalType(38, 18)).try_cast(target)
    return F.when(text.isNull(), F.lit(0).cast(target)).otherwise(F.coalesce(whole, exact))


def number_is_bad(text: Column, converted: Column) -> Column:
    return text.isNotNull() & converted.isNull()


def bare_marked(value: Column) -> Column:
    """The line with every bare value (number, ``true``, ``false``) as a marked string.

    Parsed as text, a bare value then keeps its spelling and can be told from a string."""
    return F.regexp_replace(value, _BARE_VALUE, f'$1"{BARE}$2"')


def well_marked(marked: Column) -> Column:
    """Whether every marked value is written, and placed, as JSON allows."""
    return ~marked.rlike(_NOT_A_VALUE)


def is_bare(parsed: Column) -> Column:
    """Whether a value parsed from a marked line was a number or a boolean."""
    return parsed.startswith(BARE)


def as_written(parsed: Column) -> Column:
    """A value parsed from a marked line as the line has it; nested values as compact JSON."""
    nested = F.when(parsed.rlike(r"^[{\[]"), F.regexp_replace(parsed, _NESTED_BARE, "$1")).otherwise(parsed)
    return F.when(is_bare(parsed), F.substring(parsed, len(BARE) + 1, 1 << 30)).otherwise(nested)


def string_marked(marked: Column) -> Column:
    """A line from ``bare_marked`` with a mark on string values too, which tells them from nested ones."""
    return F.regexp_replace(marked, _STRING_VALUE, f'$1"{_STRING}$2"')


def marked_type(parsed: Column) -> Column:
    """The JSON type of a value parsed from a line that ``string_marked`` made."""
    starts = lambda text: parsed.startswith(text)
    bare = _STRING + BARE
    return (
        F.when(parsed.isNull(), "null")
        .when(starts(bare + "t") | starts(bare + "f"), "boolean")
        .when(starts(bare), F.when(parsed.rlike("[.eE]"), "fraction").otherwise("integer"))
        .when(starts(_STRING), "string")
        .when(starts("{"), "object")
        .otherwise("array")
    )
