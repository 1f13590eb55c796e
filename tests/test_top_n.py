"""Top n with ties against a plain rank over all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from halfstar.operators.profile import top_n_with_ties


def _brute_force(df, by, n):
    ranked = df.withColumn("rank", F.rank().over(Window.orderBy(F.desc(by))))
    return sorted(tuple(r) for r in ranked.where(F.col("rank") <= n).collect())


@pytest.mark.parametrize(
    "values,n",
    [
        ([5.0, 4.0, 4.0, 3.0, 3.0, 3.0, 2.0, 1.0], 4),
        ([5.0, 4.0, 4.0, 3.0, 3.0, 3.0, 2.0, 1.0], 5),
        ([3.0] * 12, 10),
        ([2.0, 1.0], 10),
        ([4.0, None, 3.0, None, None], 3),
        ([4.0, 3.0, 2.0, None], 3),
        ([], 10),
    ],
)
def test_top_n_with_ties_equals_rank_over_all_rows(spark, values, n):
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(values)], "title string, score double")
    ours = sorted(tuple(r) for r in top_n_with_ties(df.repartition(3), "score", n).collect())
    assert ours == _brute_force(df, "score", n)
