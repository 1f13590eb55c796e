"""Invariants of the study's splits, tuning and plans on the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.functions.ratings import valid_rating_rows
from halfstar.operators.model import fit_additive, nested_scores
from halfstar.plans import modeling, profiling, splits
from halfstar.plans.study import Study, study_for
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.tables import load_table


def _counts(df, cols):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*cols).count().collect()}


def test_dev_plus_holdout_is_the_valid_rows(spark, data_dir):
    st = study_for(spark, data_dir)
    both = st.dev_holdout().select(*RATING_COLUMNS)
    valid = valid_rating_rows(load_table(spark, data_dir, "ratings"))
    assert _counts(both, RATING_COLUMNS) == _counts(valid, RATING_COLUMNS)


def test_holdout_keys_occur_in_dev(spark, data_dir):
    st = study_for(spark, data_dir)
    dev, hold = st.dev(), st.holdout()
    assert hold.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert hold.join(dev.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    returns = st.holdout_returns()
    assert returns.join(st.dev(), RATING_COLUMNS, "left_anti").count() == 0


def test_train_and_validation_share_items(spark, data_dir):
    st = study_for(spark, data_dir)
    t = st.train().select("item_id").distinct()
    v = st.validation().select("item_id").distinct()
    assert t.join(v, "item_id", "left_anti").count() == 0
    assert v.join(t, "item_id", "left_anti").count() == 0
    kept = st.item_alignment().where("kept").agg(F.sum(F.col("n_train") + F.col("n_validation"))).first()[0]
    assert kept == st.train_validation().count()


def test_sweep_equals_separate_fits(spark, data_dir):
    st = study_for(spark, data_dir)
    sweep = {r["lam"]: r["rmse"] for r in modeling.lambda_sweep(spark, data_dir, [0.0, 3.0]).collect()}
    for lam in (0.0, 3.0):
        mu, _ = modeling.train_mean(st)
        m = fit_additive(st.train(), [lam], mu)
        alone = modeling.score_frame(st.validation(), m).first()["rmse"]
        assert sweep[lam] == pytest.approx(alone, rel=1e-12)


def test_regularized_at_zero_equals_plain_effects(spark, data_dir):
    reg = {(r["effect"], r["key"]): r["value"] for r in modeling.regularized_effects(spark, data_dir, 0.0).collect()}
    items = {str(r["item_id"]): r["b_i"] for r in modeling.item_effects(spark, data_dir).collect()}
    for k, v in items.items():
        assert reg[("item", k)] == pytest.approx(v, abs=1e-12)


def test_report_has_seven_steps_and_rerun_is_stable(spark, data_dir, tmp_path):
    first = modeling.run_study(spark, data_dir, str(tmp_path / "study"))
    again = modeling.run_study(spark, data_dir, str(tmp_path / "study"))
    a, b = sorted(first.collect()), sorted(again.collect())
    assert len(a) == 7 and a == b


def test_plans_have_no_python_evaluation(spark, data_dir):
    jobs = [
        splits.prepare_dev_holdout,
        profiling.genre_rating_profile,
        profiling.best_rated_titles,
        modeling.validation_predictions,
        modeling.model_ladder,
    ]
    for job in jobs:
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def _pandas_fit(rows, mu, lam):
    """Sequential shrunk effects by plain pandas, NULL groups matching NULL."""
    res = rows["rating"] - mu
    effects = []
    for key in ("item_id", "user_id", "genres", "release_year"):
        sums = res.groupby(rows[key], dropna=False).agg(["sum", "count"])
        table = sums["sum"] / (sums["count"] + lam)
        effects.append((key, table))
        res = res - _lookup(rows[key], table)
    return effects


def _lookup(keys, table):
    nan_value = table[table.index.isna()]
    out = keys.map(table)
    if len(nan_value):
        out = out.where(keys.notna(), nan_value.iloc[0])
    return out


def _pandas_predict(rows, mu, effects):
    pred = pd.Series(mu, index=rows.index)
    for key, table in effects:
        pred = pred + _lookup(rows[key], table)
    return pred


def test_holdout_scores_and_predictions_against_pandas(spark, data_dir):
    st = study_for(spark, data_dir)
    scores = {r["method"]: r for r in modeling.holdout_rmse(spark, data_dir).collect()}
    lam = scores["in_sample"]["lam"]
    hold = st.holdout_release_years().toPandas()
    dated = st.dated().toPandas()
    mu_train = st.train().agg(F.avg("rating")).first()[0]
    for method, fit_rows, mu in (("in_sample", hold, mu_train), ("out_of_sample", dated, dated["rating"].mean())):
        pred = _pandas_predict(hold, mu, _pandas_fit(fit_rows, mu, lam))
        err = (hold["rating"] - pred).dropna()
        assert scores[method]["n_scored"] == len(err)
        assert scores[method]["n_missing"] == len(hold) - len(err)
        assert scores[method]["rmse"] == pytest.approx(float(np.sqrt((err**2).mean())), rel=1e-9)
    ours = modeling.holdout_predictions(spark, data_dir).toPandas()
    want = hold.assign(prediction=_pandas_predict(hold, dated["rating"].mean(), _pandas_fit(dated, dated["rating"].mean(), lam)))
    keys = ["user_id", "item_id", "rating", "ts"]
    a = ours.sort_values(keys + ["prediction"]).reset_index(drop=True)
    b = want[keys + ["prediction"]].sort_values(keys + ["prediction"]).reset_index(drop=True)
    assert len(a) == len(b)
    assert np.allclose(a["prediction"].to_numpy(float), b["prediction"].to_numpy(float), rtol=1e-9, atol=1e-12, equal_nan=True)


def test_splits_are_written_without_sorting_their_rows(spark, data_dir):
    st = study_for(spark, data_dir)
    for table in (st.dev_holdout(), st.train_validation()):
        assert not any("split=" in file for file in table.inputFiles())


def test_splits_and_counts_need_no_catalogue(spark, data_dir, tmp_path):
    st = Study(load_table(spark, data_dir, "ratings"), None, str(tmp_path / "study"))
    whole = study_for(spark, data_dir)
    assert _counts(st.dev_ratings(), RATING_COLUMNS) == _counts(whole.dev(), RATING_COLUMNS)
    assert _counts(st.aligned_ratings(), ["item_id", "split"]) == _counts(whole.train_validation(), ["item_id", "split"])
    assert modeling.train_item_sums(st)[1] == whole.train().select("item_id").distinct().count()


def test_ladder_moves_no_rating_by_item_or_user(spark, data_dir):
    """Scores from the item sums that clustered rows carry equal those of a plain fit and joins."""
    st = study_for(spark, data_dir)
    rows = modeling.clustered_split(st, "validation")
    assert "item_id" not in rows.columns
    model = modeling.train_fit(st, [0.0])
    found, plain = nested_scores(rows, model).first(), nested_scores(st.validation(), model).first()
    assert found.asDict() == pytest.approx(plain.asDict(), rel=1e-9)
