"""Sources and sinks: Parquet tables, raw '::' text lines, text export."""

from halfstar.sources.export import export_rating_lines, rating_lines
from halfstar.sources.lines import (
    cast_columns,
    parse_rating_lines,
    parse_title_lines,
    read_rating_text,
    read_title_text,
)
from halfstar.sources.tables import load_table, table_path

__all__ = [
    "cast_columns",
    "export_rating_lines",
    "load_table",
    "parse_rating_lines",
    "parse_title_lines",
    "rating_lines",
    "read_rating_text",
    "read_title_text",
    "table_path",
]
