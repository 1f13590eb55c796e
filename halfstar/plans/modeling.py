"""Jobs that fit, tune and score the additive rating model.

Fitted effect tables and tuning scores are written to the study's
workspace, so every job of a study reuses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import release_year
from halfstar.operators.model import (
    AdditiveModel,
    effect_rows,
    fit_additive,
    global_mean as mean_of,
    group_counts,
    nested_scores,
    predict,
    item_sums,
    score_sums,
    sweep_scores,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.taste import add_taste, learn_taste
from halfstar.operators.tuning import grid_search
from halfstar.plans.study import STUDY_SPLITS_SQL, Study, study_for
from halfstar.workspace import clustered

DEFAULT_LAMBDA = 5.0
SWEEP_LAMBDAS = (2.0, 3.0, 4.0, 5.0, 6.0)
LADDER_METHODS = ("mean", "item", "item_user", "item_user_genres", "item_user_genres_year")
MODEL_COLUMNS = ["item_id", "user_id", "genres", "release_year", "rating"]


def _cents(lambdas: Sequence[float]) -> str:
    return "_".join(str(round(v * 100)) for v in lambdas)


def train_mean(st: Study) -> tuple[float, int]:
    if "train_mean" not in st._values:
        st._values["train_mean"] = mean_of(st.train_ratings())
    return st._values["train_mean"]


def fit(
    st: Study, rows_name: str, rows: DataFrame, lambdas: Sequence[float], mu: float | None = None, items: DataFrame | None = None
) -> AdditiveModel:
    """Fit (or reuse) a model on ``rows``; effect tables go to the workspace. ``items`` is as in ``fit_additive``."""
    key = f"fits/{rows_name}-lam{_cents(lambdas)}" + ("" if mu is None else f"-mu{mu!r}")
    if key not in st._values:

        def materialize(effect: str, df: DataFrame) -> DataFrame:
            return st.workspace.table(f"{key}/{effect}", lambda: df)

        st._values[key] = fit_additive(rows, lambdas, mu, materialize=materialize, items=items)
    return st._values[key]


def train_fit(st: Study, lambdas: Sequence[float]) -> AdditiveModel:
    mu, _ = train_mean(st)
    items, _ = train_item_sums(st)
    return fit(st, "train", clustered_split(st, "train"), lambdas, mu, items)


def dated_fit(st: Study, lambdas: Sequence[float]) -> AdditiveModel:
    """The model of all development rows."""
    return fit(st, "dated", clustered_dated(st), lambdas, items=dated_item_sums(st))


def train_item_sums(st: Study) -> tuple[DataFrame, int]:
    """Per training item rows and rating sums, written once per study."""
    if "train_item_sums" not in st._values:
        table = st._table("train_item_sums", lambda: item_sums(st.train_ratings()))
        st._values["train_item_sums"] = (table, table.count())
    return st._values["train_item_sums"]


def dated_item_sums(st: Study) -> DataFrame:
    """Per development item rows and rating sums, written once per study."""
    return st._table("dated_item_sums", lambda: item_sums(st.dev_ratings()))


def clustered_rows(st: Study) -> DataFrame:
    """All development rows clustered by user, with their item's sums over the train and over all rows.

    They are written once, and every fit and tuning round reads them where
    they lie. Rows of items that the splits do not share have no ``split``.
    """
    if "clustered_rows" not in st._values:
        dropped = st.item_alignment().where("not kept").select("item_id")
        unaligned = lookup_join(st.dev_ratings(), dropped, ["item_id"], "left_semi", row_bytes=16)
        columns = ["user_id", "item_id", "rating"]
        rows = st.aligned_ratings().select(*columns, "split").unionByName(
            unaligned.select(*columns, F.lit(None).cast("string").alias("split"))
        )
        train = train_item_sums(st)[0].withColumnsRenamed({"n_i": "n_train", "sum_i": "sum_train"})
        items = st.attach_titles(dated_item_sums(st).join(train, "item_id", "left"))
        items = items.withColumn("release_year", release_year("title")).drop("title").checkpoint()
        size = items.agg(F.count("*").alias("items"), F.sum("n_i").alias("rows")).first()
        n_rows = size["rows"] or 0
        rows = lookup_join(
            rows, items, ["item_id"], "left", row_bytes=100, table_rows=size["items"], counted=st.dev_ratings(), n_ordered=n_rows
        )
        st._values["clustered_rows"] = clustered(rows.drop("item_id"), "user_id", n_rows=n_rows)
    return st._values["clustered_rows"]


def clustered_dated(st: Study) -> DataFrame:
    return clustered_rows(st).drop("n_train", "sum_train", "split")


def clustered_split(st: Study, split: str) -> DataFrame:
    """The train or validation rows, with their item's sums over the train rows."""
    rows = clustered_rows(st).where(F.col("split") == split).drop("n_i", "sum_i", "split")
    return rows.withColumnsRenamed({"n_train": "n_i", "sum_train": "sum_i"})


def sweep(st: Study, lambdas: Sequence[float]) -> list[dict]:
    """Validation scores of the train fit for every shrinkage value, one query per call."""
    mu, _ = train_mean(st)
    items, n_items = train_item_sums(st)
    train, validation = clustered_split(st, "train"), clustered_split(st, "validation")
    if "train_groups" not in st._values:
        st._values["train_groups"] = group_counts(train)
    return sweep_scores(train, validation, lambdas, mu, items, n_items, st._values["train_groups"])


def score_frame(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row per shrinkage value: lam, rmse, n_scored, n_missing (rows with a prediction scored)."""
    m = len(model.lambdas)
    wide = score_sums(rows, model)
    args = ", ".join(
        f"CAST({model.lambdas[j]!r} AS DOUBLE), rmse_{j}, n_scored_{j}, n_missing_{j}" for j in range(m)
    )
    return wide.selectExpr(f"stack({m}, {args}) AS (lam, rmse, n_scored, n_missing)")


def _effect_table(spark: SparkSession, data_dir: str, name: str, out: str) -> DataFrame:
    st = study_for(spark, data_dir)
    e = train_fit(st, [0.0]).effect(name)
    return e.table.select(e.key, F.col("n").cast("bigint").alias("n"), F.col("b_0").alias(out))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train rating (the constant predictor) and the train rows."""
    return study_for(spark, data_dir).train_ratings().agg(
        F.avg("rating").alias("mu"), F.count("*").alias("n")
    )


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_table(spark, data_dir, "item", "b_i")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_table(spark, data_dir, "user", "b_u")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_table(spark, data_dir, "genres", "b_g")


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_table(spark, data_dir, "year", "b_y")


def regularized_effects(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """The four shrunk effects for one shrinkage value, one row per group."""
    return effect_rows(train_fit(study_for(spark, data_dir), [lam]))


def validation_predictions(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Every validation rating with the prediction of the model fitted on train."""
    st = study_for(spark, data_dir)
    model = train_fit(st, [lam])
    return predict(st.with_features(st.validation_ratings()), model).select(
        "user_id", "item_id", "rating", "ts", F.col("prediction_0").alias("prediction")
    )


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the five nested unshrunk models."""
    return ladder(study_for(spark, data_dir))


def ladder(st: Study) -> DataFrame:
    """Validation RMSE of the five nested unshrunk models of a study."""
    model = train_fit(st, [0.0])
    wide = nested_scores(clustered_split(st, "validation"), model)
    args = ", ".join(
        f"{k + 1}, '{name}', rmse_{k}, n_scored_{k}, n_missing_{k}" for k, name in enumerate(LADDER_METHODS)
    )
    return wide.selectExpr(
        f"stack({len(LADDER_METHODS)}, {args}) AS (step, method, rmse, n_scored, n_missing)"
    )


def lambda_sweep(spark: SparkSession, data_dir: str, lams: Sequence[float] = SWEEP_LAMBDAS) -> DataFrame:
    """Validation RMSE for each shrinkage value of a grid, all refitted in one pass."""
    st = study_for(spark, data_dir)
    scores = sweep(st, list(lams))
    return spark.createDataFrame(
        [(s["lam"], s["rmse"], s["n_scored"], s["n_missing"]) for s in scores],
        "lam double, rmse double, n_scored bigint, n_missing bigint",
    )


def tuning(st: Study) -> DataFrame:
    """The 19 fits of the three tuning rounds (written once per study)."""

    def build() -> DataFrame:
        rows = grid_search(lambda lams: sweep(st, lams))
        return st.spark.createDataFrame(
            [(r["round"], r["lam"], r["rmse"], r["n_scored"], r["chosen"]) for r in rows],
            "round int, lam double, rmse double, n_scored bigint, chosen boolean",
        )

    return st._table("tuning", build)


def tuned_lambda(st: Study) -> tuple[float, float]:
    """The round 3 choice and its validation RMSE."""
    if "tuned" not in st._values:
        row = tuning(st).where("round = 3 AND chosen").first()
        st._values["tuned"] = (row["lam"], row["rmse"])
    return st._values["tuned"]


def tune_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three successively finer grid searches on validation RMSE: 5, 9 and 5 fits."""
    return tuning(study_for(spark, data_dir))


def lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (lam, rmse) points of the first two tuning rounds."""
    return (
        tuning(study_for(spark, data_dir))
        .where(F.col("round") <= 2)
        .select(F.col("round").alias("stage"), "lam", "rmse")
    )


def _holdout_scores(st: Study) -> DataFrame:
    lam, _ = tuned_lambda(st)
    mu, _ = train_mean(st)
    rows = st.holdout_release_years()
    in_model = fit(st, "holdout", rows.select(*MODEL_COLUMNS), [lam], mu)
    out_model = dated_fit(st, [lam])
    parts = []
    for method, model in (("in_sample", in_model), ("out_of_sample", out_model)):
        parts.append(
            score_frame(rows, model).select(
                F.lit(method).alias("method"), "lam", "rmse", "n_scored", "n_missing"
            )
        )
    return parts[0].unionByName(parts[1])


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's holdout RMSE: effects fitted on the holdout itself, and out of sample."""
    return _holdout_scores(study_for(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout rating predicted by the tuned model fitted on all development rows."""
    st = study_for(spark, data_dir)
    lam, _ = tuned_lambda(st)
    model = dated_fit(st, [lam])
    return predict(st.holdout_release_years(), model).select(
        "user_id", "item_id", "rating", "ts", F.col("prediction_0").alias("prediction")
    )


def taste_predictions(st: Study) -> DataFrame:
    """Each holdout rating with the tuned model's ``baseline`` and the ``prediction`` that adds the user's taste.

    Taste is learned from what the model leaves unexplained in the
    development rows. A prediction is NULL where the baseline is.
    """
    lam, _ = tuned_lambda(st)
    model = dated_fit(st, [lam])
    if "taste" not in st._values:
        left = F.col("rating") - F.col("prediction_0")
        st._values["taste"] = learn_taste(predict(st.with_features(st.dev_ratings()), model).select("user_id", "item_id", left.alias("residual")))
    rows = add_taste(predict(st.holdout_release_years(), model), st._values["taste"])
    baseline = F.col("prediction_0")
    return rows.select(
        "user_id", "item_id", "rating", "ts", baseline.alias("baseline"), (baseline + F.col("taste")).alias("prediction")
    )


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ratings predicted from learned personal taste on top of the tuned model."""
    return taste_predictions(study_for(spark, data_dir))


def scoreboard(st: Study) -> DataFrame:
    """Seven rows: the five ladder models, the tuned model and the holdout score."""

    def build() -> DataFrame:
        steps = ladder(st).select("step", "method", "rmse")
        lam, best = tuned_lambda(st)
        in_sample = _holdout_scores(st).where("method = 'in_sample'").first()["rmse"]
        tail = st.spark.createDataFrame(
            [(6, "regularized", best), (7, "holdout", in_sample)], "step int, method string, rmse double"
        )
        return steps.unionByName(tail)

    return st._table("scoreboard", build)


def rating_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study, from ratings and catalogue to a seven-row RMSE scoreboard."""
    return scoreboard(study_for(spark, data_dir))


def run_study(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the study on the tables in ``input_dir`` and write every table to ``output_dir``.

    Writes the development, holdout, train and validation splits, the fitted
    effects, the tuning scores and the scoreboard, in a folder of their own
    for each state of the input. A rerun on unchanged tables reuses what is
    written and returns the same scores; changed tables are studied anew.
    """
    st = study_for(spark, input_dir, output_dir)
    st.dev_holdout()
    st.train_validation()
    return scoreboard(st)


def _model_sql(lams: Sequence[float]) -> str:
    """The study's splits plus the shrunk effects for each value of ``lams``, in DuckDB SQL."""
    values = ", ".join(f"(CAST({v!r} AS DOUBLE))" for v in lams)
    return STUDY_SPLITS_SQL + f""",
lams(lam) AS (VALUES {values}),
mu AS (SELECT avg(rating) AS mu FROM train),
fx_item AS (
    SELECT l.lam, t.item_id, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + l.lam) AS b
    FROM train t, mu, lams l GROUP BY l.lam, t.item_id
),
fx_user AS (
    SELECT i.lam, t.user_id, count(*) AS n, sum(t.rating - mu.mu - i.b) / (count(*) + i.lam) AS b
    FROM train t JOIN fx_item i ON t.item_id = i.item_id, mu GROUP BY i.lam, t.user_id
),
fx_genres AS (
    SELECT i.lam, t.genres, count(*) AS n, sum(t.rating - mu.mu - i.b - u.b) / (count(*) + i.lam) AS b
    FROM train t JOIN fx_item i ON t.item_id = i.item_id
    JOIN fx_user u ON t.user_id = u.user_id AND u.lam = i.lam, mu
    GROUP BY i.lam, t.genres
),
fx_year AS (
    SELECT i.lam, t.release_year, count(*) AS n,
           sum(t.rating - mu.mu - i.b - u.b - g.b) / (count(*) + i.lam) AS b
    FROM train t JOIN fx_item i ON t.item_id = i.item_id
    JOIN fx_user u ON t.user_id = u.user_id AND u.lam = i.lam
    JOIN fx_genres g ON t.genres IS NOT DISTINCT FROM g.genres AND g.lam = i.lam, mu
    GROUP BY i.lam, t.release_year
),
scored AS (
    SELECT l.lam, v.user_id, v.item_id, v.rating, v.ts,
           mu.mu + i.b + u.b + g.b + y.b AS prediction
    FROM validation v CROSS JOIN lams l CROSS JOIN mu
    LEFT JOIN fx_item i ON v.item_id = i.item_id AND i.lam = l.lam
    LEFT JOIN fx_user u ON v.user_id = u.user_id AND u.lam = l.lam
    LEFT JOIN fx_genres g ON v.genres IS NOT DISTINCT FROM g.genres AND g.lam = l.lam
    LEFT JOIN fx_year y ON v.release_year IS NOT DISTINCT FROM y.release_year AND y.lam = l.lam
)
"""


GLOBAL_MEAN_SQL = STUDY_SPLITS_SQL + "SELECT avg(rating) AS mu, count(*) AS n FROM train"

ITEM_EFFECTS_SQL = _model_sql([0.0]) + "SELECT item_id, n, b AS b_i FROM fx_item"

USER_EFFECTS_SQL = _model_sql([0.0]) + "SELECT user_id, n, b AS b_u FROM fx_user"

GENRE_EFFECTS_SQL = _model_sql([0.0]) + "SELECT genres, n, b AS b_g FROM fx_genres"

YEAR_EFFECTS_SQL = _model_sql([0.0]) + "SELECT release_year, n, b AS b_y FROM fx_year"

REGULARIZED_EFFECTS_SQL = _model_sql([DEFAULT_LAMBDA]) + """
SELECT 'item' AS effect, CAST(item_id AS VARCHAR) AS key, n, b AS value FROM fx_item
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, b FROM fx_user
UNION ALL SELECT 'genres', genres, n, b FROM fx_genres
UNION ALL SELECT 'year', CAST(release_year AS VARCHAR), n, b FROM fx_year
"""

VALIDATION_PREDICTIONS_SQL = _model_sql([DEFAULT_LAMBDA]) + """
SELECT user_id, item_id, rating, ts, prediction FROM scored
"""

LAMBDA_SWEEP_SQL = _model_sql(SWEEP_LAMBDAS) + """
SELECT lam, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(prediction) AS n_scored,
       count(*) - count(prediction) AS n_missing
FROM scored GROUP BY lam
"""

MODEL_LADDER_SQL = _model_sql([0.0]) + """,
nested AS (
    SELECT v.rating, mu.mu AS p1, mu.mu + i.b AS p2, mu.mu + i.b + u.b AS p3,
           mu.mu + i.b + u.b + g.b AS p4, mu.mu + i.b + u.b + g.b + y.b AS p5
    FROM validation v CROSS JOIN mu
    LEFT JOIN fx_item i ON v.item_id = i.item_id
    LEFT JOIN fx_user u ON v.user_id = u.user_id
    LEFT JOIN fx_genres g ON v.genres IS NOT DISTINCT FROM g.genres
    LEFT JOIN fx_year y ON v.release_year IS NOT DISTINCT FROM y.release_year
),
long AS (
    SELECT 1 AS step, 'mean' AS method, rating, p1 AS p FROM nested
    UNION ALL SELECT 2, 'item', rating, p2 FROM nested
    UNION ALL SELECT 3, 'item_user', rating, p3 FROM nested
    UNION ALL SELECT 4, 'item_user_genres', rating, p4 FROM nested
    UNION ALL SELECT 5, 'item_user_genres_year', rating, p5 FROM nested
)
SELECT CAST(step AS INTEGER) AS step, method, sqrt(avg((rating - p) ^ 2)) AS rmse,
       count(p) AS n_scored, count(*) - count(p) AS n_missing
FROM long GROUP BY step, method
"""
