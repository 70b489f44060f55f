"""Decode and clean payloads that mix text with binary framing bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    replace,
    sha2,
    unhex,
)

from waybill.functions.columns import ColumnOrName, as_column

UNPRINTABLE_PATTERN = r"[^\x20-\x7E]"
# Length prefixes from the binary framing that happen to be printable and appear next to a field.
FRAMING_CHARACTERS = " *$"
EXTRA_CAPITAL_PATTERN = "^[A-Z](?=[A-Z][a-z])"


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(as_column(data).cast("string"))


def printable(text: ColumnOrName) -> Column:
    """Replace each code point outside printable ASCII with ``|``."""
    return regexp_replace(text, UNPRINTABLE_PATTERN, "|")


def remove_nul_chars(text: ColumnOrName) -> Column:
    """Remove U+0000, which text columns in relational databases reject."""
    return replace(text, lit("\x00"), lit(""))


def clean_text(span: Column) -> Column:
    """Strip framing from printable text and collapse spaces; return null if nothing remains."""
    trimmed = btrim(replace(span, lit("|"), lit(" ")), lit(FRAMING_CHARACTERS))
    return nullif(regexp_replace(trimmed, "  +", " "), lit(""))


def tidy_items(span: Column) -> Column:
    """Apply :func:`clean_text` and drop a length prefix that appears as a leading capital."""
    return regexp_replace(clean_text(span), EXTRA_CAPITAL_PATTERN, "")


def digest(content: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of long text in equality comparisons."""
    return unhex(sha2(content, 256))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern matches the entire text, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
