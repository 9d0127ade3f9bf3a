"""Parse untrusted strings into typed values. Invalid values become null instead of raising."""

import string
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Placeholders that spreadsheets and export tools write for missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts are too lenient (they accept "12d", "2024-1" and year 0), so the format is
# validated first and the cast only checks that the value is valid. A regex match costs more than
# the cast itself, so it only runs on values that fail a cheaper fast-path check.
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_MONTH_FIRST_DATE_PATTERN = r"^(\d\d)/(\d\d)/(?!0000)(\d{4})\z"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def strip(text: Column) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_key(text: Column) -> Column:
    """Normalize a category, brand or warehouse key by stripping and upper-casing it."""
    # Stripping by a character list is slow, so skip it when both ends are visible ASCII characters.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.upper(F.when(is_trimmed, text).otherwise(strip(text)))


def parse_key(text: Column) -> Column:
    """Return the normalized key, or null if the value is one of ``NULL_TOKENS``."""
    # Checking for null tokens outside the normalization keeps the generated code small enough for
    # the JVM to compile: Spark codegen inlines an argument's code everywhere it is used.
    return F.when(~text.isin(*NULL_TOKENS), normalize_key(text))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def _starts_with_nonzero_digit(text: Column) -> Column:
    return (text >= "1") & (text < ":")


def _ends_with_digit(text: Column) -> Column:
    return F.lit(string.digits).contains(F.substring(text, -1, 1))


def _is_plain_number(text: Column) -> Column:
    """Fast-path check that a cast yields a decimal or null: no padding, word, suffix or ``0x``."""
    return (
        _starts_with_nonzero_digit(text) | text.startswith("0.")
    ) & _ends_with_digit(text)


def _is_plain_timestamp(text: Column) -> Column:
    """Fast-path check that the separators rule out short fields, fractions and time zones."""
    length = F.octet_length(text)
    has_date = (F.instr(text, "-") == 5) & (F.substring(text, 8, 1) == "-")
    has_time = (
        (length == 19) & (F.instr(text, ":") == 14) & (F.substring(text, 17, 1) == ":")
    )
    has_digit_ends = _starts_with_nonzero_digit(text) & _ends_with_digit(text)
    return has_date & ((length == 10) | has_time) & has_digit_ends


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction and exponent; -0 becomes 0."""
    stripped = strip(text)
    is_decimal = _is_plain_number(text) | text.rlike(_DECIMAL_PATTERN)
    decimal_text = F.when(is_decimal, text).when(
        stripped.rlike(_DECIMAL_PATTERN), stripped
    )
    # Modulo infinity leaves finite numbers unchanged and turns an overflow into NaN. Unlike a
    # comparison, it references the parsed value only once, so the string is parsed only once.
    number = decimal_text.try_cast("double") % float("inf") + 0.0
    return F.nanvl(number, F.lit(None))


def parse_ship_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss``, or ``MM/dd/yyyy``, as ``timestamp_ntz``."""
    stripped = strip(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    stripped_iso_date = F.regexp_replace(
        stripped, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"
    )
    return (
        F.when(_is_plain_timestamp(text), text)
        .when(text.rlike(_MONTH_FIRST_DATE_PATTERN), iso_date)
        .when(stripped.rlike(_MONTH_FIRST_DATE_PATTERN), stripped_iso_date)
        .when(stripped.rlike(_ISO_TIMESTAMP_PATTERN), stripped)
        .try_cast("timestamp_ntz")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column has string type and therefore needs parsing."""
    return isinstance(df.schema[name].dataType, StringType)


def null_if_nan(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a column of any type, so missing values are always null."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(column(name), F.lit(None))
    return column(name)


def number_of(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to double."""
    if is_string_column(df, name):
        return parse_number(column(name))
    return null_if_nan(df, name).try_cast("double")


def parse_ship_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a string, date or timestamp column to ``timestamp_ntz``."""
    if is_string_column(df, name):
        return parse_ship_time(column(name))
    return column(name).cast("timestamp_ntz")


def parse_date(df: DataFrame, name: str) -> Column:
    """Convert a ``yyyy-MM-dd`` string, date or timestamp column to date."""
    if is_string_column(df, name):
        return parse_iso_date(column(name))
    return column(name).cast("date")
