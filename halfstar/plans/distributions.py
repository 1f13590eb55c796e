"""Jobs that return the numbers behind the study's distribution plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import profile
from halfstar.operators.histogram import equal_width_histogram, width_histogram
from halfstar.operators.joins import lookup_join
from halfstar.operators.smoothing import gaussian_density, loess_curve
from halfstar.plans.modeling import train_item_sums, train_mean
from halfstar.plans.study import STUDY_SPLITS_SQL, study_for

ACTIVE_MORE_THAN = 50


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per half-star bin, flagging whole stars."""
    hist = width_histogram(study_for(spark, data_dir).dev_ratings(), "rating", 0.5)
    return hist.withColumn("is_whole_star", F.col("center") == F.floor("center"))


def _log_count_histogram(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    counts = profile.count_per(study_for(spark, data_dir).dev_ratings(), key)
    return equal_width_histogram(counts, F.log10("n"), 50)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per bin of log10(their development rating count), 50 bins."""
    return _log_count_histogram(spark, data_dir, "user_id")


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per bin of log10(their development rating count), 50 bins."""
    return _log_count_histogram(spark, data_dir, "item_id")


def user_average_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per bin of their half-star-rounded mean rating, ten bins."""
    per_user = profile.user_rating_profile(study_for(spark, data_dir).dev_ratings())
    return equal_width_histogram(per_user, "mean_rating", 10)


def popularity_rating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve with a 95% band of item mean rating against item rating count, 80 points."""
    items = profile.mean_rating_per(study_for(spark, data_dir).dev_ratings(), "item_id")
    return loess_curve(items, "n", "mean_rating", span=0.1, points=80)


def active_user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per development user with over 50 rows: mean of rating - mu - b_i (NULL if an item is unseen).

    mu and the unshrunk item effects come from the training set.
    """
    st = study_for(spark, data_dir)
    mu, _ = train_mean(st)
    items, n_items = train_item_sums(st)
    unshrunk = items.select("item_id", ((F.col("sum_i") - F.col("n_i") * F.lit(mu)) / F.col("n_i")).alias("b_i"))
    rows = lookup_join(
        st.dev_ratings().select("user_id", "item_id", "rating"),
        unshrunk,
        ["item_id"],
        "left",
        row_bytes=24,
        table_rows=n_items,
    )
    res = F.col("rating") - F.lit(mu) - F.col("b_i")
    per_user = rows.groupBy("user_id").agg(
        F.count("*").alias("n"), F.avg(res).alias("_mean"), F.count("b_i").alias("_known")
    )
    return per_user.where(F.col("n") > ACTIVE_MORE_THAN).select(
        "user_id", "n", F.when(F.col("_known") == F.col("n"), F.col("_mean")).alias("bias")
    )


def user_bias_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the active-user biases at 512 points over their range."""
    return gaussian_density(active_user_bias(spark, data_dir), "bias", 512)


_HIST = """
SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * s.w AS center, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT min(x) AS lo, CASE WHEN max(x) = min(x) THEN 0.0 ELSE (max(x) - min(x)) / {k} END AS w FROM xs) s,
     (SELECT range AS bin FROM range(0, (SELECT max(bin) FROM binned) + 1)) b
     LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) c ON b.bin = c.bin
"""


def _hist_sql(values: str, k: int) -> str:
    return STUDY_SPLITS_SQL + f""",
xs AS ({values}),
stats AS (SELECT min(x) AS lo, max(x) AS hi FROM xs),
binned AS (
    SELECT CASE WHEN stats.hi = stats.lo THEN 0
                ELSE CAST(ceil((x - stats.lo) / ((stats.hi - stats.lo) / {k}) - 0.5) AS BIGINT) END AS bin
    FROM xs, stats
)
""" + _HIST.format(k=k)


RATING_HISTOGRAM_SQL = STUDY_SPLITS_SQL + """,
binned AS (SELECT CAST(ceil((rating - 0.25) / 0.5) AS BIGINT) AS bin FROM dev),
bins AS (SELECT range AS bin FROM range((SELECT min(bin) FROM binned), (SELECT max(bin) FROM binned) + 1))
SELECT b.bin * 0.5 AS center, CAST(coalesce(c.n, 0) AS BIGINT) AS n, b.bin * 0.5 = floor(b.bin * 0.5) AS is_whole_star
FROM bins b LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) c ON b.bin = c.bin
"""

USER_ACTIVITY_HISTOGRAM_SQL = _hist_sql("SELECT log10(count(*)) AS x FROM dev GROUP BY user_id", 49)

ITEM_POPULARITY_HISTOGRAM_SQL = _hist_sql("SELECT log10(count(*)) AS x FROM dev GROUP BY item_id", 49)

USER_AVERAGE_HISTOGRAM_SQL = _hist_sql(
    "SELECT round_even(avg(rating) * 2, 0) / 2 AS x FROM dev GROUP BY user_id", 9
)

_ACTIVE_USER_BIAS_STEPS = STUDY_SPLITS_SQL + """,
mu AS (SELECT avg(rating) AS mu FROM train),
bi AS (SELECT item_id, avg(rating - mu.mu) AS b_i FROM train, mu GROUP BY item_id),
per_user AS (
    SELECT d.user_id, count(*) AS n, avg(d.rating - mu.mu - bi.b_i) AS m, count(bi.b_i) AS known
    FROM dev d CROSS JOIN mu LEFT JOIN bi ON d.item_id = bi.item_id GROUP BY d.user_id
),
active_user_bias AS (
    SELECT user_id, n, CASE WHEN known = n THEN m END AS bias FROM per_user WHERE n > 50
)"""

ACTIVE_USER_BIAS_SQL = _ACTIVE_USER_BIAS_STEPS + """
SELECT user_id, n, bias FROM active_user_bias
"""

# The density of the biases summed row by row over a 512-point grid; the
# bandwidth's minimum falls back to the standard deviation, then to the size of
# the biases, which are all equal, then to 1.
USER_BIAS_DENSITY_SQL = _ACTIVE_USER_BIAS_STEPS + """,
b AS (SELECT bias AS v FROM active_user_bias WHERE bias IS NOT NULL AND NOT isnan(bias)),
st AS (
    SELECT count(*) AS n, coalesce(stddev_samp(v), 0) AS s,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, min(v) AS lo, max(v) AS hi
    FROM b
),
bw AS (
    SELECT *, 0.9 * CASE WHEN least(s, iqr / 1.34) > 0 THEN least(s, iqr / 1.34)
                         WHEN s > 0 THEN s WHEN hi <> 0 THEN abs(hi) ELSE 1.0 END * pow(n, -0.2) AS h
    FROM st WHERE n > 0
),
grid AS (SELECT range AS k, lo + range * (hi - lo) / 511 AS x FROM bw, range(512))
SELECT CAST(grid.k + 1 AS INTEGER) AS point, grid.x,
       sum(exp(-0.5 * pow((grid.x - b.v) / bw.h, 2))) / (bw.n * bw.h * sqrt(2 * pi())) AS density
FROM grid, b, bw
GROUP BY grid.k, grid.x, bw.n, bw.h
"""
