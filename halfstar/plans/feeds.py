"""Jobs over the delivered feeds: parse, validate, quarantine, append, upsert, export.

The writing jobs (``ingest_rating_feed_job``, ``append_rating_feed_job``,
``upsert_title_feed_job``, ``export_rating_lines_job``) take their output
folders as arguments and never overwrite; the registered queries run them
into a workspace folder keyed by the input files, so reruns reuse the
written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import __version__
from halfstar.operators import feeds
from halfstar.operators.joins import lookup_join
from halfstar.schemas import JOINED_COLUMNS
from halfstar.sources.export import export_rating_lines as write_rating_lines
from halfstar.sources.lines import parse_rating_lines, parse_title_lines, read_rating_text, read_title_text
from halfstar.sources.tables import load_table, table_path
from halfstar.workspace import Workspace, checkpoint_root, input_fingerprint


def feed_workspace(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> Workspace:
    """The workspace for jobs on the given tables as they are now."""
    tag = input_fingerprint(spark, [table_path(data_dir, t) for t in tables])
    return Workspace(spark, f"{checkpoint_root(spark)}/halfstar-{__version__}/feeds-{'-'.join(tables)}-{tag}")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating lines split into four typed fields by position."""
    return parse_rating_lines(load_table(spark, data_dir, "rating_feed")).select(
        "line_no", "received_at", "user_id", "item_id", "rating", "ts"
    )


def read_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered catalogue lines split into item id, title and genres by position."""
    return parse_title_lines(load_table(spark, data_dir, "title_feed")).select(
        "line_no", "received_at", "item_id", "title", "genres"
    )


def ingest_rating_feed_job(feed: DataFrame, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Write the feed's good rows and its quarantine to ``ws``; return both tables."""
    checked = feeds.checked_rating_lines(feed)
    good = ws.table("good_ratings", lambda: feeds.good_ratings(checked))
    bad = ws.table("rating_quarantine", lambda: feeds.quarantined(checked))
    return good, bad


def ingest_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good delivered ratings as typed rows, one per good line; the rest is quarantined."""
    ws = feed_workspace(spark, data_dir, ("rating_feed",))
    good, _ = ingest_rating_feed_job(load_table(spark, data_dir, "rating_feed"), ws)
    return good


def rating_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating lines that fail validation, with the first reason."""
    return feeds.quarantined(feeds.checked_rating_lines(load_table(spark, data_dir, "rating_feed")))


def append_rating_feed_job(ratings: DataFrame, feed: DataFrame, ws: Workspace) -> DataFrame:
    """Write the rating log with the feed's new ratings to ``ws``, quarantining bad lines.

    Rerunning with the same inputs reuses the written table; running on the
    result with the same feed adds nothing.
    """
    good, _ = ingest_rating_feed_job(feed, ws)
    return ws.table("merged_ratings", lambda: feeds.append_ratings(ratings, good))


def append_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log plus each good delivered rating it does not already hold."""
    ws = feed_workspace(spark, data_dir, ("ratings", "rating_feed"))
    return append_rating_feed_job(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "rating_feed"), ws
    )


def upsert_title_feed_job(titles: DataFrame, feed: DataFrame, ws: Workspace) -> DataFrame:
    """Write the updated catalogue and the unusable lines to ``ws``; return the catalogue."""
    checked = feeds.checked_title_lines(feed)
    ws.table("title_quarantine", lambda: checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"))
    usable = checked.where(F.col("reason").isNull())
    return ws.table("catalogue", lambda: feeds.upsert_titles(titles, feeds.latest_title_versions(usable)))


def upsert_title_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with new items inserted and corrected items at their latest delivered version."""
    ws = feed_workspace(spark, data_dir, ("titles", "title_feed"))
    return upsert_title_feed_job(
        load_table(spark, data_dir, "titles"), load_table(spark, data_dir, "title_feed"), ws
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows that the delivery adds or changes, with old and new values, for review before it is applied."""
    checked = feeds.checked_title_lines(load_table(spark, data_dir, "title_feed"))
    versions = feeds.latest_title_versions(checked.where(F.col("reason").isNull()))
    return feeds.title_changes(load_table(spark, data_dir, "titles"), versions)


def load_rating_files(spark: SparkSession, ratings_path: str, titles_path: str) -> DataFrame:
    """Delivered '::' text files of ratings and titles as one typed table, a row per rating line."""
    titles = read_title_text(spark, titles_path)
    joined = lookup_join(read_rating_text(spark, ratings_path), titles, ["item_id"], "left", row_bytes=160)
    return joined.select(*JOINED_COLUMNS)


def title_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered catalogue lines that cannot be applied, with the first reason."""
    checked = feeds.checked_title_lines(load_table(spark, data_dir, "title_feed"))
    return checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery quality of the rating feed."""
    return feeds.feed_quality_by_day(load_table(spark, data_dir, "rating_feed"))


def export_rating_lines_job(ratings: DataFrame, ws: Workspace) -> DataFrame:
    """Write the ratings as one folder of '::' text lines; return the written lines."""
    path, done = ws.location("rating_lines")
    if not done:
        write_rating_lines(ratings, path)
    return ratings.sparkSession.read.schema("line string").text(path)


def export_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log as headerless '::' lines that read back to the same values."""
    ws = feed_workspace(spark, data_dir, ("ratings",))
    return export_rating_lines_job(load_table(spark, data_dir, "ratings"), ws)


_TRIM = r"regexp_replace({f}, '^[\s[:cntrl:]]+|[\s[:cntrl:]]+$', '', 'g')"


def _long(f: str) -> str:
    t = _TRIM.format(f=f)
    return f"coalesce(TRY_CAST({t} AS BIGINT), TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT))"


_PARSED_RATING_LINES = f"""
WITH parsed AS (
    SELECT line_no, received_at, line, len(string_split(line, '::')) AS n_fields,
           {_long("string_split(line, '::')[1]")} AS user_id,
           {_long("string_split(line, '::')[2]")} AS item_id,
           TRY_CAST({_TRIM.format(f="string_split(line, '::')[3]")} AS DOUBLE) AS rating,
           {_long("string_split(line, '::')[4]")} AS ts
    FROM rating_feed
),
checked AS (
    SELECT *, CASE WHEN n_fields IS NULL OR n_fields <> 4 THEN 'fields'
                   WHEN user_id IS NULL THEN 'user_id'
                   WHEN item_id IS NULL THEN 'item_id'
                   WHEN rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating'
                   WHEN ts IS NULL THEN 'ts' END AS reason
    FROM parsed
)
"""

READ_RATING_LINES_SQL = _PARSED_RATING_LINES + """
SELECT line_no, received_at, user_id, item_id, rating, ts FROM parsed
"""

INGEST_RATING_FEED_SQL = _PARSED_RATING_LINES + """
SELECT line_no, received_at, user_id, item_id, rating, ts FROM checked WHERE reason IS NULL
"""

RATING_FEED_REJECTS_SQL = _PARSED_RATING_LINES + """
SELECT line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

APPEND_RATING_FEED_SQL = _PARSED_RATING_LINES + """
SELECT user_id, item_id, rating, ts FROM ratings
UNION ALL
SELECT * FROM (
    SELECT DISTINCT user_id, item_id, rating, ts FROM checked WHERE reason IS NULL
    EXCEPT
    SELECT user_id, item_id, rating, ts FROM ratings
)
"""

FEED_ARRIVAL_LAG_SQL = _PARSED_RATING_LINES + """,
d AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM checked),
firsts AS (
    SELECT day, count(*) AS f FROM (SELECT line, arg_min(day, line_no) AS day FROM d WHERE line IS NOT NULL GROUP BY line)
    GROUP BY day
)
SELECT d.day, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_good,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reason IS NULL AND epoch(received_at) - ts > 86400) AS n_late,
       count(line) - coalesce(max(firsts.f), 0) AS n_repeated
FROM d LEFT JOIN firsts ON d.day = firsts.day GROUP BY d.day
"""

_PARSED_TITLE_LINES = f"""
WITH parsed AS (
    SELECT line_no, received_at, line, len(string_split(line, '::')) AS n_fields,
           {_long("string_split(regexp_replace(line, '\\r$', ''), '::')[1]")} AS item_id,
           string_split(regexp_replace(line, '\\r$', ''), '::')[2] AS title,
           string_split(regexp_replace(line, '\\r$', ''), '::')[3] AS genres
    FROM title_feed
),
checked AS (
    SELECT *, CASE WHEN n_fields IS NULL OR n_fields <> 3 THEN 'fields'
                   WHEN item_id IS NULL THEN 'item_id'
                   WHEN title = '' THEN 'title' END AS reason
    FROM parsed
)
"""

READ_TITLE_LINES_SQL = _PARSED_TITLE_LINES + """
SELECT line_no, received_at, item_id, title, genres FROM parsed
"""

TITLE_FEED_REJECTS_SQL = _PARSED_TITLE_LINES + """
SELECT line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

_LATEST_TITLES = _PARSED_TITLE_LINES + """,
latest AS (
    SELECT item_id, arg_max(title, (received_at, line_no)) AS title,
           nullif(arg_max(genres, (received_at, line_no)), '') AS genres
    FROM checked WHERE reason IS NULL GROUP BY item_id
)
"""

UPSERT_TITLE_FEED_SQL = _LATEST_TITLES + """
SELECT item_id, title, genres FROM titles WHERE item_id NOT IN (SELECT item_id FROM latest)
UNION ALL SELECT item_id, title, genres FROM latest
"""

CATALOGUE_CHANGES_SQL = _LATEST_TITLES + """
SELECT l.item_id, CASE WHEN t.item_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       t.title AS old_title, t.genres AS old_genres, l.title AS new_title, l.genres AS new_genres
FROM latest l LEFT JOIN titles t ON l.item_id = t.item_id
WHERE t.item_id IS NULL OR t.title IS DISTINCT FROM l.title OR t.genres IS DISTINCT FROM l.genres
"""
