"""Text parsing: '::' fields, lenient casts and the year suffix of titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the delivered text files: two colons, taken literally.
FIELD_SEPARATOR = "::"

# A title ends in its release year as "(YYYY)"; nothing may follow the ")".
_YEAR_LENGTH = len("(YYYY)")

# White space and control characters around a field, such as a carriage return.
_EDGE_BLANKS = r"^[\s\p{Cntrl}]+|[\s\p{Cntrl}]+$"

# A number as people write it. Casts to double also take Java literals such
# as "4d" and "0x1p2", which are no numbers in a delivered file.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """The '::'-separated fields of a line; empty fields are kept."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, NULL when missing."""
    return F.get(fields, position - 1)


def trim_blank(text: Column | str) -> Column:
    """Drop leading and trailing white space and control characters."""
    return F.regexp_replace(_col(text), _EDGE_BLANKS, "")


def lenient_long(text: Column | str) -> Column:
    """Text as a 64-bit integer, else as a number truncated toward zero, else NULL.

    '3.7' gives 3 and '123.0' gives 123; the direct cast comes first so that
    large ids stay exact.
    """
    return F.coalesce(trim_blank(text).try_cast("bigint"), lenient_double(text).try_cast("bigint"))


def lenient_double(text: Column | str) -> Column:
    """Text as a double, else NULL ('NA', '4,5', '4d' and '' give NULL)."""
    t = trim_blank(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def _ends_in_year(title: Column) -> Column:
    # Looks at the last six characters only: a search of whole titles costs more than the rest of a row's work.
    return F.translate(F.substring(title, -_YEAR_LENGTH, _YEAR_LENGTH), "0123456789", "0" * 10) == "(0000)"


def release_year(title: Column | str) -> Column:
    """The four digits of a trailing '(YYYY)' as a bigint, else NULL."""
    t = _col(title)
    return F.when(_ends_in_year(t), F.substring(t, 1 - _YEAR_LENGTH, 4)).cast("bigint")


def strip_release_year(title: Column | str) -> Column:
    """The title without its trailing '(YYYY)'; the space before it stays."""
    t = _col(title)
    return F.when(_ends_in_year(t), t.substr(F.lit(1), F.length(t) - _YEAR_LENGTH)).otherwise(t)
