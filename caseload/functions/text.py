"""Column functions for building, normalizing and comparing strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column

LAST_TEN_DIGITS = "[0-9]{10}$"
PLACEHOLDER_PHONE = "0000000000"
# A long CRM id is the short id followed by a checksum.
SHORT_ID_LENGTH = 15
ID_CHECKSUM_LENGTH = 3


def join_strict(separator: str, first: ColumnOrName, *rest: ColumnOrName) -> Column:
    """Concatenate parts with a separator. Unlike ``concat_ws``, return null if any part is null."""
    separator_col = F.lit(separator)
    return F.concat(
        first, *(column for part in rest for column in (separator_col, part))
    )


def record_url(prefix: str, record_id: ColumnOrName, suffix: str = "") -> Column:
    """Build a record's URL, or return null if the id is null."""
    return F.concat(F.lit(prefix), as_column(record_id).cast("string"), F.lit(suffix))


def display_case_number(display_name: ColumnOrName) -> Column:
    """Extract the case number from a display name: ``'12 - 3 - Ruiz'`` gives ``'12 - 3'``."""
    separator = " - "
    parts = (
        F.trim(F.split_part(display_name, F.lit(separator), F.lit(n))) for n in (1, 2)
    )
    return join_strict(separator, *parts)


def trim_dashes(text: ColumnOrName) -> Column:
    """Remove leading and trailing dashes."""
    return F.btrim(text, F.lit("-"))


def strip_code_suffix(text: ColumnOrName) -> Column:
    """Remove a trailing two-digit code: ``'U-visa 02'`` gives ``'U-visa'``."""
    return F.regexp_replace(text, r"\s\d{2}\z", "")


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def strip_checksum(crm_id: ColumnOrName) -> Column:
    """Remove the trailing three-character checksum from a long CRM id."""
    return F.left(crm_id, F.length(crm_id) - ID_CHECKSUM_LENGTH)


def crm_key(crm_id: ColumnOrName) -> Column:
    """Return the prefix shared by the long and short forms of a CRM id, for use as a join key."""
    return F.substring(crm_id, 1, SHORT_ID_LENGTH)


def phone_key(phone: ColumnOrName) -> Column:
    """Normalize a phone number to its last ten digits, or null if it has fewer."""
    return _first_match(extract_digits(phone), LAST_TEN_DIGITS)


def valid_phone_key(phone: ColumnOrName) -> Column:
    """Return :func:`phone_key`, or null for the placeholder that staff enter for "no phone"."""
    return _first_match(
        extract_digits(phone), f"(?!{PLACEHOLDER_PHONE}){LAST_TEN_DIGITS}"
    )


def _first_match(text: Column, pattern: str) -> Column:
    """Return the first match. ``regexp_substr`` would evaluate its input twice inside a filter."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), 0)


def email_key(email: ColumnOrName) -> Column:
    """Lowercase and trim an email address, or return null if it has no ``@``."""
    return F.when(as_column(email).contains("@"), F.lower(F.trim(email)))


def name_key(name: ColumnOrName) -> Column:
    """Lowercase and trim a name and collapse repeated spaces, returning null if it is empty."""
    return blank_to_null(F.regexp_replace(F.lower(F.trim(name)), " {2,}", " "))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove Spanish diacritics, both precomposed and combining, from lowercase text."""
    return F.translate(
        F.regexp_replace(text, r"[\u0300-\u036f]", ""), "áéíóúüñ", "aeiouun"
    )


def source_label(marketing_source: ColumnOrName) -> Column:
    """Lowercase and trim a marketing source, defaulting to ``'unknown'`` if null or blank."""
    return F.coalesce(
        blank_to_null(F.lower(F.trim(marketing_source))), F.lit("unknown")
    )


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text equals any of the values, ignoring case as the CRM does."""
    return F.lower(text).isin([value.lower() for value in values])


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring case. Null gives false."""
    lowercase_text = F.lower(text)
    has_match = F.lit(False)
    for substring in substrings:
        has_match = has_match | lowercase_text.contains(substring.lower())
    return F.coalesce(has_match, F.lit(False))
