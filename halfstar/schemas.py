"""Explicit schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

TITLES = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_FEED = FEED_LINES
TITLE_FEED = FEED_LINES

RATING_COLUMNS = [f.name for f in RATINGS.fields]
JOINED_COLUMNS = RATING_COLUMNS + ["title", "genres"]
DATED_COLUMNS = JOINED_COLUMNS + ["release_year", "year_rated", "item_age"]

TABLE_SCHEMAS = {
    "ratings": RATINGS,
    "titles": TITLES,
    "rating_feed": RATING_FEED,
    "title_feed": TITLE_FEED,
}
