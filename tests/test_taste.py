import random

import pytest
from pyspark.sql import functions as F

from halfstar.functions.ratings import valid_rating_rows
from halfstar.plans import modeling
from halfstar.plans.study import Study, study_for


def errors(df):
    """Root mean squared errors of baseline and prediction."""
    squares = [F.sqrt(F.avg((F.col("rating") - F.col(c)) ** 2)) for c in ("baseline", "prediction")]
    return df.where("baseline IS NOT NULL").agg(*squares).first()


def test_taste_keeps_the_holdout_rows(spark, data_dir):
    found = modeling.factor_predictions(spark, data_dir)
    baseline, prediction = errors(found)
    assert prediction <= 1.01 * baseline
    keys = ["user_id", "item_id", "rating", "ts"]
    plain = modeling.holdout_predictions(spark, data_dir).select(*keys, F.round("prediction", 9))
    assert found.select(*keys, F.round("baseline", 9)).exceptAll(plain).count() == 0 and found.count() == plain.count()


def test_planted_taste_is_found(spark, data_dir, tmp_path):
    """Ratings are raised where user and item are both even or both odd, and lowered elsewhere."""
    st = study_for(spark, data_dir)
    step = F.when(F.col("user_id") % 2 == F.col("item_id") % 2, 1.0).otherwise(-1.0)
    rating = F.greatest(F.lit(0.5), F.least(F.lit(5.0), F.col("rating") + step))
    changed = Study(valid_rating_rows(st.ratings).withColumn("rating", rating), st.titles, str(tmp_path / "study"))
    baseline, prediction = errors(modeling.taste_predictions(changed))
    assert prediction <= 0.8 * baseline
