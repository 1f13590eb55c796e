"""Jobs that review the study: what it leaves out, and where its model errs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import HALF_STARS, valid_rating_condition
from halfstar.functions.text import release_year
from halfstar.functions.time import utc_date_of_timestamp, utc_year
from halfstar.operators.feeds import checked_rating_lines, good_ratings, new_arrivals
from halfstar.operators.joins import lookup_join
from halfstar.operators.model import AdditiveModel, join_effect, predict
from halfstar.plans.modeling import dated_fit, holdout_predictions, tuned_lambda
from halfstar.plans.study import STUDY_SPLITS_SQL, study_for
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.tables import load_table


def unused_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged ratings that the study neither learns from nor scores.

    ``invalid`` rows fail the checks of a rating; ``unaligned`` ones are
    development rows of items that the train and validation candidates do
    not share. With the holdout, train and validation rows they are the log.
    """
    st = study_for(spark, data_dir)
    invalid = st.ratings.where(~F.coalesce(valid_rating_condition(), F.lit(False)))
    dropped = st.item_alignment().where("not kept").select("item_id")
    unaligned = lookup_join(st.dev_ratings(), dropped, ["item_id"], "left_semi", row_bytes=16)
    return invalid.select(*RATING_COLUMNS, F.lit("invalid").alias("reason")).unionByName(
        unaligned.select(*RATING_COLUMNS, F.lit("unaligned").alias("reason"))
    )


def _magnitude(n: str):
    """The largest power of ten that is not above a count."""
    return F.rpad(F.lit("1"), F.length(F.col(n).cast("string")), "0")


def error_profile(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """Errors of a model on rated rows, broken down by what is known of them: (breakdown, value, n, mean_error, rmse).

    ``rows`` has the model's keys, rating and ts. Rows without a prediction
    are left out. Each row counts once in a breakdown, but for ``genre``,
    where it counts for each of its genres. Errors are summed per
    combination of values first, so few rows are expanded.
    """
    scored = predict(rows, model).where(F.col("prediction_0").isNotNull())
    for name, key in (("item", "item_id"), ("user", "user_id")):
        effect = model.effect(name)
        counts = effect.table.select(key, F.col("n").alias(f"{name}_n"))
        scored = lookup_join(scored, counts, [key], "left", row_bytes=24, table_rows=effect.n_rows, counted=rows)
    values = {
        "release_year": F.col("release_year").cast("string"),
        "year_rated": utc_year("ts").cast("string"),
        "item_ratings": _magnitude("item_n"),
        "user_ratings": _magnitude("user_n"),
    }
    error = F.col("rating") - F.col("prediction_0")
    cells = scored.groupBy("genres", *[v.alias(k) for k, v in values.items()]).agg(
        F.count("*").alias("n"), F.sum(error).alias("error"), F.sum(error * error).alias("square")
    )
    genres = F.coalesce(F.array_distinct(F.split("genres", r"\|")), F.array(F.lit(None).cast("string")))
    pairs = [F.array(F.struct(F.lit(k).alias("breakdown"), F.col(k).alias("value"))) for k in values]
    pairs.append(F.transform(genres, lambda g: F.struct(F.lit("genre").alias("breakdown"), g.alias("value"))))
    long = cells.select("n", "error", "square", F.explode(F.concat(*pairs)).alias("of"))
    total = F.sum("n")
    return long.groupBy("of.breakdown", "of.value").agg(
        total.alias("n"), (F.sum("error") / total).alias("mean_error"), F.sqrt(F.sum("square") / total).alias("rmse")
    )


def holdout_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tuned model errs on the holdout: by genre, years, and the ratings known of the item and user."""
    st = study_for(spark, data_dir)
    lam, _ = tuned_lambda(st)
    return error_profile(st.holdout_release_years(), dated_fit(st, [lam]))


def _pairs(higher: Sequence[Column], lower: Sequence[Column]) -> Column:
    """Pairs of a row in ``higher`` with a lower-rated one in ``lower``; both hold counts per half-star value, ascending."""
    return reduce(Column.__add__, [n * reduce(Column.__add__, lower[:k]) for k, n in enumerate(higher) if k > 0])


def order_accuracy(scored: DataFrame, decimals: int = 6) -> DataFrame:
    """Per user, how often the predictions of two ratings are in the order of the ratings.

    Returns (user_id, n_pairs, n_right, n_tied, accuracy) for users with
    ratings that differ. Pairs are counted, not built: each user's rows are
    counted per rounded prediction and half-star value, and running counts
    say how many rows of every value have a lower prediction.
    """
    place = F.round(F.round("prediction", decimals) * 10**decimals).cast("long")
    names = [f"c_{k}" for k in range(len(HALF_STARS))]
    of_value = [F.count_if(F.col("rating") == v).alias(name) for name, v in zip(names, HALF_STARS)]
    places = scored.where(F.col("prediction").isNotNull()).groupBy("user_id", place.alias("place")).agg(*of_value)
    before = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumns({f"before_{name}": F.coalesce(F.sum(name).over(before), F.lit(0)) for name in names})
    here = [F.col(name) for name in names]
    right, tied = _pairs(here, [F.col(f"before_{name}") for name in names]), _pairs(here, here)
    users = places.groupBy("user_id").agg(
        F.sum(right).alias("n_right"), F.sum(tied).alias("n_tied"), *[F.sum(name).alias(name) for name in names]
    )
    users = users.select("user_id", _pairs(here, here).alias("n_pairs"), "n_right", "n_tied").where(F.col("n_pairs") > 0)
    return users.withColumn("accuracy", (F.col("n_right") + F.col("n_tied") / 2) / F.col("n_pairs"))


def ranking_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how often the tuned model orders two titles as the user's own holdout ratings do."""
    return order_accuracy(holdout_predictions(spark, data_dir))


def drift_by_day(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """Errors of a fitted model on later ratings per ``day``: (day, n_scored, n_new, mean_error, rmse).

    ``rows`` has the model's keys, rating and day. A user, item, genres value
    or year that the model has not met adds nothing to a prediction, so every
    row is scored; ``n_new`` counts those with an unmet user or item.
    """
    prediction = F.lit(model.mu)
    delivered = rows
    for effect in model.effects:
        rows = join_effect(rows, effect, 1, delivered).withColumnRenamed("b_0", f"_{effect.name}")
        prediction = prediction + F.coalesce(f"_{effect.name}", F.lit(0.0))
    unmet = F.col("_user").isNull() | F.col("_item").isNull()
    errors = rows.select("day", unmet.alias("new"), (F.col("rating") - prediction).alias("error"))
    return errors.groupBy("day").agg(
        F.count("*").alias("n_scored"),
        F.count_if("new").alias("n_new"),
        F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def rating_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the saved tuned model on newly delivered ratings per UTC delivery day, to see when it needs refitting.

    A rating counts once, on the day it was first delivered, and not at all
    if the rating log holds it already. The model never learns from the feed.
    """
    st = study_for(spark, data_dir)
    lam, _ = tuned_lambda(st)
    good = good_ratings(checked_rating_lines(load_table(spark, data_dir, "rating_feed")))
    year, day = release_year("title").alias("release_year"), utc_date_of_timestamp("received_at").alias("day")
    # The rating log is searched once; what is new in the feed is small beside it.
    new = new_arrivals(st.ratings, good).checkpoint()
    rows = st.attach_titles(new).select("user_id", "item_id", "rating", "genres", year, day)
    return drift_by_day(rows, dated_fit(st, [lam]))


UNUSED_RATINGS_SQL = STUDY_SPLITS_SQL + """
SELECT user_id, item_id, rating, ts, 'invalid' AS reason FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR ts IS NULL OR rating IS NULL
   OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL
SELECT user_id, item_id, rating, ts, 'unaligned' FROM dev
WHERE item_id IN (SELECT item_id FROM item_alignment WHERE n_train = 0 OR n_validation = 0)
"""
