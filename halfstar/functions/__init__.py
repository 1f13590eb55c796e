"""Column expressions: parsing, casting, dates and rating arithmetic."""

from halfstar.functions.ratings import (
    HALF_STARS,
    is_valid_rating,
    round_to_half,
    valid_rating_rows,
)
from halfstar.functions.text import (
    field,
    lenient_double,
    lenient_long,
    release_year,
    split_fields,
    strip_release_year,
    trim_blank,
)
from halfstar.functions.time import utc_date, utc_date_of_timestamp, utc_year

__all__ = [
    "HALF_STARS",
    "field",
    "is_valid_rating",
    "lenient_double",
    "lenient_long",
    "release_year",
    "round_to_half",
    "split_fields",
    "strip_release_year",
    "trim_blank",
    "utc_date",
    "utc_date_of_timestamp",
    "utc_year",
    "valid_rating_rows",
]
