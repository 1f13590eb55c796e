"""Jobs give the same answers whatever the session time zone and ANSI setting."""

import pytest

from halfstar.plans import feeds, profiling, splits
from tests.compare import assert_same_rows, duckdb_frame


@pytest.fixture
def la_lenient_session(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job,sql",
    [
        (splits.dated_ratings, splits.DATED_RATINGS_SQL),
        (profiling.latest_rating_year, profiling.LATEST_RATING_YEAR_SQL),
        (profiling.ratings_per_rated_year, profiling.RATINGS_PER_RATED_YEAR_SQL),
        (feeds.feed_arrival_lag, feeds.FEED_ARRIVAL_LAG_SQL),
        (feeds.rating_feed_rejects, feeds.RATING_FEED_REJECTS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_same_answer_in_other_session(la_lenient_session, data_dir, job, sql):
    assert_same_rows(job(la_lenient_session, data_dir), duckdb_frame(data_dir, sql))
