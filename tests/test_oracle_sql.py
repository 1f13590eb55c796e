"""Each job against its DuckDB reference SQL over the same tables."""

import pytest

from halfstar.plans import catalogue, distributions, feeds, modeling, profiling, splits
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (splits.joined_ratings, splits.JOINED_RATINGS_SQL),
    (splits.prepare_dev_holdout, splits.PREPARE_DEV_HOLDOUT_SQL),
    (splits.quantile_strata, splits.QUANTILE_STRATA_SQL),
    (splits.holdout_returns, splits.HOLDOUT_RETURNS_SQL),
    (splits.dated_ratings, splits.DATED_RATINGS_SQL),
    (splits.prepare_train_validation, splits.PREPARE_TRAIN_VALIDATION_SQL),
    (splits.align_on_item, splits.ALIGN_ON_ITEM_SQL),
    (splits.item_release_years, splits.ITEM_RELEASE_YEARS_SQL),
    (splits.holdout_release_years, splits.HOLDOUT_RELEASE_YEARS_SQL),
    (splits.validation_unseen_users, splits.VALIDATION_UNSEEN_USERS_SQL),
    (profiling.dataset_dimensions, profiling.DATASET_DIMENSIONS_SQL),
    (profiling.dataset_summary, profiling.DATASET_SUMMARY_SQL),
    (profiling.missing_value_report, profiling.MISSING_VALUE_REPORT_SQL),
    (profiling.ratings_per_user, profiling.RATINGS_PER_USER_SQL),
    (profiling.ratings_per_item, profiling.RATINGS_PER_ITEM_SQL),
    (profiling.user_rating_profile, profiling.USER_RATING_PROFILE_SQL),
    (profiling.item_rating_profile, profiling.ITEM_RATING_PROFILE_SQL),
    (profiling.latest_rating_year, profiling.LATEST_RATING_YEAR_SQL),
    (profiling.rating_by_year_and_age, profiling.RATING_BY_YEAR_AND_AGE_SQL),
    (profiling.ratings_per_rated_year, profiling.RATINGS_PER_RATED_YEAR_SQL),
    (profiling.release_year_profile, profiling.RELEASE_YEAR_PROFILE_SQL),
    (profiling.genre_rating_profile, profiling.GENRE_RATING_PROFILE_SQL),
    (profiling.genre_combinations, profiling.GENRE_COMBINATIONS_SQL),
    (profiling.genre_vocabulary, profiling.GENRE_VOCABULARY_SQL),
    (profiling.frequent_titles, profiling.FREQUENT_TITLES_SQL),
    (profiling.active_user_rows, profiling.ACTIVE_USER_ROWS_SQL),
    (profiling.most_rated_items, profiling.MOST_RATED_ITEMS_SQL),
    (profiling.best_rated_titles, profiling.BEST_RATED_TITLES_SQL),
    (profiling.top_genres, profiling.TOP_GENRES_SQL),
    (profiling.preview_dated_rows, profiling.PREVIEW_DATED_ROWS_SQL),
    (catalogue.clean_titles, catalogue.CLEAN_TITLES_SQL),
    (catalogue.item_genres, catalogue.ITEM_GENRES_SQL),
    (catalogue.shared_titles, catalogue.SHARED_TITLES_SQL),
    (catalogue.orphan_ratings, catalogue.ORPHAN_RATINGS_SQL),
    (catalogue.repeated_ratings, catalogue.REPEATED_RATINGS_SQL),
    (modeling.global_mean, modeling.GLOBAL_MEAN_SQL),
    (modeling.item_effects, modeling.ITEM_EFFECTS_SQL),
    (modeling.user_effects, modeling.USER_EFFECTS_SQL),
    (modeling.genre_effects, modeling.GENRE_EFFECTS_SQL),
    (modeling.year_effects, modeling.YEAR_EFFECTS_SQL),
    (modeling.regularized_effects, modeling.REGULARIZED_EFFECTS_SQL),
    (modeling.validation_predictions, modeling.VALIDATION_PREDICTIONS_SQL),
    (modeling.lambda_sweep, modeling.LAMBDA_SWEEP_SQL),
    (modeling.model_ladder, modeling.MODEL_LADDER_SQL),
    (distributions.rating_histogram, distributions.RATING_HISTOGRAM_SQL),
    (distributions.user_activity_histogram, distributions.USER_ACTIVITY_HISTOGRAM_SQL),
    (distributions.item_popularity_histogram, distributions.ITEM_POPULARITY_HISTOGRAM_SQL),
    (distributions.user_average_histogram, distributions.USER_AVERAGE_HISTOGRAM_SQL),
    (distributions.active_user_bias, distributions.ACTIVE_USER_BIAS_SQL),
    (distributions.user_bias_density, distributions.USER_BIAS_DENSITY_SQL),
    (feeds.read_rating_lines, feeds.READ_RATING_LINES_SQL),
    (feeds.ingest_rating_feed, feeds.INGEST_RATING_FEED_SQL),
    (feeds.rating_feed_rejects, feeds.RATING_FEED_REJECTS_SQL),
    (feeds.append_rating_feed, feeds.APPEND_RATING_FEED_SQL),
    (feeds.feed_arrival_lag, feeds.FEED_ARRIVAL_LAG_SQL),
    (feeds.read_title_lines, feeds.READ_TITLE_LINES_SQL),
    (feeds.title_feed_rejects, feeds.TITLE_FEED_REJECTS_SQL),
    (feeds.upsert_title_feed, feeds.UPSERT_TITLE_FEED_SQL),
    (feeds.catalogue_changes, feeds.CATALOGUE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duckdb_frame(data_dir, sql))
