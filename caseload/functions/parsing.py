"""Strict parsers for string columns.

Each parser returns null for invalid input, so one bad value never fails a job. A plain cast would
be too lenient: it accepts ``'2024'`` as a date and ``'y'`` as a boolean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from caseload.functions import ColumnOrName, as_column
from caseload.functions.dates import utc_time
from caseload.functions.money import MONEY

WHOLE_NUMBER = r"[+-]?\d+"
PLAIN_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)"
JSON_DECIMAL = PLAIN_DECIMAL + r"([eE][+-]?\d{1,3})?"
ISO_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_INSTANT = ISO_DAY + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})"

# Captures everything between the previous match and the next number with a fraction or exponent.
_JSON_NUMBER_PREFIX = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
# Detects numbers that, as doubles, would be formatted in scientific notation or lose precision.
_EXCEEDS_DOUBLE_PRECISION = r"\.(?:(?<=\d{8}\.)|\d{9})"
# Unicode noncharacters, which never appear at the start of real text.
NUMBER_MARKER = "\ufdd0\ufdd1"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    # A non-match yields an empty string, which casts to null. The input is evaluated only once.
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", 0).try_cast(data_type)


def parse_long(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer."""
    return _cast_if_matches(text, WHOLE_NUMBER, "bigint")


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, also accepting JSON values such as ``44.0``."""
    return _cast_if_matches(F.regexp_replace(text, r"\.0+\z", ""), WHOLE_NUMBER, "int")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean."""
    return _cast_if_matches(text, "true|false", "boolean")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, ISO_DAY, "date")


def parse_instant(text: ColumnOrName) -> Column:
    """The UTC wall time of an instant written like ``2024-05-06T07:08:09.000-0600``."""
    return utc_time(_cast_if_matches(text, ISO_INSTANT, "timestamp"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a JSON number as a monetary amount, rounded half-up to cents."""
    return _cast_if_matches(text, JSON_DECIMAL, MONEY)


def parse_money_text(text: ColumnOrName) -> Column:
    """Parse a manually entered amount such as ``$1,234.50``, rounded half-up to cents."""
    return _cast_if_matches(F.trim(F.translate(text, "$,", "")), PLAIN_DECIMAL, MONEY)


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse exactly one complete JSON object with the given schema.

    ``from_json`` ignores trailing content after the first value. Wrapping the input as the first
    element of a two-element array forces the parser to read to the end.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    elements = F.from_json(wrapped, ArrayType(schema), STRICT_JSON)
    # Bind the parsed value to a lambda variable so that referencing it twice parses only once.
    return F.transform(
        F.array(elements), lambda pair: F.when(F.size(pair) == 2, pair[0])
    )[0]


def json_field(text: ColumnOrName, name: str) -> Column:
    """Extract a top-level field of a JSON object as a string."""
    return parse_json_object(text, StructType().add(name, StringType()))[name]


def json_id(text: ColumnOrName, name: str) -> Column:
    """Extract a top-level JSON field as a bigint, from an integer or a string of ASCII digits."""
    numeric_id = parse_json_object(text, StructType().add(name, LongType()))[name]
    return F.coalesce(
        _cast_if_matches(json_field(text, name), r"\d+", "bigint"), numeric_id
    )


def quote_json_numbers(text: ColumnOrName, marker: str = "") -> Column:
    """Convert JSON numbers with a fraction or exponent to strings prefixed with ``marker``.

    Spark's JSON reader converts these numbers through a double, but preserves strings verbatim.
    """
    return F.regexp_replace(text, _JSON_NUMBER_PREFIX + _JSON_NUMBER, f'$1"{marker}$2"')


def unquote_json_numbers(text: ColumnOrName) -> Column:
    """Restore the JSON numbers that were quoted with ``NUMBER_MARKER``."""
    return F.regexp_replace(text, f'"{NUMBER_MARKER}([-+.eE0-9]+)"', "$1")


def preserve_number_precision(text: ColumnOrName) -> Column:
    """Quote non-integer JSON numbers if any is too long for a double, which is uncommon."""
    text = as_column(text)
    return F.when(
        text.rlike(_EXCEEDS_DOUBLE_PRECISION), quote_json_numbers(text)
    ).otherwise(text)
