"""Queries whose result can be restated in SQL agree with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same
from reelkit.plans import (accounts, activity, catalog, erasure, features, impressions, ingest, membership,
                           profiling, regression, royalties)

CASES = [
    (regression.spend_regression_by_plan, regression.SPEND_REGRESSION_BY_PLAN_SQL),
    (catalog.movie_rating_stats, catalog.MOVIE_RATING_STATS_SQL),
    (catalog.rating_by_genre, catalog.RATING_BY_GENRE_SQL),
    (activity.sessionize_plays, activity.SESSIONIZE_PLAYS_SQL),
    (activity.bucketize_watch_seconds, activity.BUCKETIZE_WATCH_SECONDS_SQL),
    (activity.exact_percentiles_watch_seconds, activity.EXACT_PERCENTILES_WATCH_SECONDS_SQL),
    (features.member_feature_table, features.MEMBER_FEATURE_TABLE_SQL),
    (features.member_holdout_folds, features.MEMBER_HOLDOUT_FOLDS_SQL),
    (features.impute_birth_year, features.IMPUTE_BIRTH_YEAR_SQL),
    (impressions.index_categories, impressions.INDEX_CATEGORIES_SQL),
    (ingest.merge_ratings_current, ingest.MERGE_RATINGS_CURRENT_SQL),
    (activity.daily_active_members, activity.DAILY_ACTIVE_MEMBERS_SQL),
    (activity.retention_cohorts, activity.RETENTION_COHORTS_SQL),
    (catalog.popular_movies_per_genre, catalog.POPULAR_MOVIES_PER_GENRE_SQL),
    (profiling.top_values_categorical, profiling.TOP_VALUES_CATEGORICAL_SQL),
    (ingest.apply_member_updates, ingest.APPLY_MEMBER_UPDATES_SQL),
    (ingest.ingest_payments, ingest.INGEST_PAYMENTS_SQL),
    (catalog.movie_mean_baseline_evaluation, catalog.MOVIE_MEAN_BASELINE_EVALUATION_SQL),
    (impressions.slot_baseline_classification_metrics,
     impressions.SLOT_BASELINE_CLASSIFICATION_METRICS_SQL),
    (profiling.null_rate_report, profiling.NULL_RATE_REPORT_SQL),
    (features.member_genre_pivot, features.MEMBER_GENRE_PIVOT_SQL),
    (catalog.title_completion_rate, catalog.TITLE_COMPLETION_RATE_SQL),
    (impressions.ad_frequency_capping_report, impressions.AD_FREQUENCY_CAPPING_REPORT_SQL),
    (profiling.profile_numeric_columns, profiling.PROFILE_NUMERIC_COLUMNS_SQL),
    (accounts.concurrent_streams_per_member, accounts.CONCURRENT_STREAMS_PER_MEMBER_SQL),
    (impressions.impression_history_features, impressions.IMPRESSION_HISTORY_FEATURES_SQL),
    (erasure.erase_deleted_members, erasure.ERASE_DELETED_MEMBERS_SQL),
    (membership.member_profile_history, membership.MEMBER_PROFILE_HISTORY_SQL),
    (membership.member_survival_curve, membership.MEMBER_SURVIVAL_CURVE_SQL),
    (royalties.title_royalty_shares, royalties.TITLE_ROYALTY_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    import duckdb
    from reelkit.sources.tables import RAW_TABLES
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
