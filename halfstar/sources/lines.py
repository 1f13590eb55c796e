"""Raw '::' text lines to typed rows.

Lines are split on the literal two-character separator, fields are taken by
position and cast leniently: quotes are plain text, a missing field is NULL
and text that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.text import (
    FIELD_SEPARATOR,
    field,
    lenient_double,
    lenient_long,
    split_fields,
)
from halfstar.schemas import RATINGS, TITLES


def parse_rating_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_no", "received_at")) -> DataFrame:
    """Rating lines ``UserID::ItemID::Rating::Timestamp`` to typed columns.

    Adds ``n_fields``, the number of '::' fields of the line (NULL for a NULL
    line), so that validation can reject lines with the wrong shape.
    """
    parts = split_fields("line")
    return lines.select(
        *keep,
        lenient_long(field(parts, 1)).alias("user_id"),
        lenient_long(field(parts, 2)).alias("item_id"),
        lenient_double(field(parts, 3)).alias("rating"),
        lenient_long(field(parts, 4)).alias("ts"),
        F.size(parts).alias("n_fields"),
        "line",
    )


def parse_title_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_no", "received_at")) -> DataFrame:
    """Catalogue lines ``ItemID::Title::Genres`` to typed columns.

    Title and genres keep their text as delivered, except that a trailing
    carriage return is removed from the last field present.
    """
    clean = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = split_fields(clean)
    return lines.select(
        *keep,
        lenient_long(field(parts, 1)).alias("item_id"),
        field(parts, 2).alias("title"),
        field(parts, 3).alias("genres"),
        F.size(split_fields("line")).alias("n_fields"),
        "line",
    )


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string").text(path).withColumnRenamed("value", "line")


def cast_columns(fields: DataFrame, schema: T.StructType) -> DataFrame:
    """Name text columns by position after ``schema`` and cast them leniently.

    Integers go through ``lenient_long`` (so '3.7' gives 3), doubles through
    ``lenient_double``; text that does not parse becomes NULL. Strings stay
    as they are.
    """
    out = []
    for src, f in zip(fields.columns, schema.fields):
        c = F.col(src)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = lenient_long(c).cast(f.dataType)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = lenient_double(c).cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return fields.select(*out)


def split_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Headerless text files split on the literal ``sep`` into the fields of ``schema``."""
    parts = F.split(F.col("line"), re.escape(sep), -1)
    raw = _text_lines(spark, path).select(*[field(parts, i + 1).alias(f"_{i}") for i in range(len(schema.fields))])
    return cast_columns(raw, schema)


def read_rating_text(spark: SparkSession, path: str, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Headerless rating text files to ``user_id, item_id, rating, ts``."""
    return split_text(spark, path, RATINGS, sep)


def read_title_text(spark: SparkSession, path: str, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Headerless catalogue text files to ``item_id, title, genres``.

    Title and genres keep their text; a trailing carriage return is removed.
    """
    if sep == FIELD_SEPARATOR:
        return parse_title_lines(_text_lines(spark, path), keep=()).select("item_id", "title", "genres")
    return split_text(spark, path, TITLES, sep)
