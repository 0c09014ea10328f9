"""Every deterministic job equals its reference SQL (run by DuckDB) on the same tables."""

from __future__ import annotations

import pytest

from affinity.plans import event_jobs, event_sql, insight_sql, insights, long_term, long_term_sql, profiles, profiles_sql
from affinity.plans import reranking, stream_jobs, training
from affinity.sources.tables import Tables
from tests.compare import assert_same, duck

CASES = {
    "user_brand_activity_totals": (long_term.user_brand_activity_totals, long_term_sql.USER_BRAND_ACTIVITY_TOTALS),
    "user_brand_percent_ranks": (long_term.user_brand_percent_ranks, long_term_sql.USER_BRAND_PERCENT_RANKS),
    "user_brand_preference_scores": (long_term.user_brand_preference_scores,
                                     long_term_sql.USER_BRAND_PREFERENCE_SCORES),
    "recall_top10": (long_term.recall_top10, long_term_sql.RECALL_TOP10),
    "recall_undefined_score_zero": (long_term.recall_undefined_score_zero, long_term_sql.RECALL_UNDEFINED_SCORE_ZERO),
    "recall_top10_window": (long_term.recall_top10_window, long_term_sql.RECALL_TOP10_WINDOW),
    "recall_list_history": (long_term.recall_list_history, long_term_sql.RECALL_LIST_HISTORY),
    "reranked_list_products": (reranking.reranked_list_products, profiles_sql.RERANKED_LIST_PRODUCTS),
    "brand_item_counts": (long_term.brand_item_counts, long_term_sql.BRAND_ITEM_COUNTS),
    "brand_names": (long_term.brand_names, long_term_sql.BRAND_NAMES),
    "brand_dimension": (long_term.brand_dimension, long_term_sql.BRAND_DIMENSION),
    "recall_ranked_named": (long_term.recall_ranked_named, long_term_sql.RECALL_RANKED_NAMED),
    "brand_recall_list": (long_term.brand_recall_list, long_term_sql.BRAND_RECALL_LIST),
    "category_vocabulary": (profiles.category_vocabulary, profiles_sql.CATEGORY_VOCABULARY),
    "feature_layout": (profiles.feature_layout, profiles_sql.FEATURE_LAYOUT),
    "category_feature_index": (profiles.category_feature_index, profiles_sql.CATEGORY_FEATURE_INDEX),
    "user_category_views": (profiles.user_category_views, profiles_sql.USER_CATEGORY_VIEWS),
    "brand_category_visitors": (profiles.brand_category_visitors, profiles_sql.BRAND_CATEGORY_VISITORS),
    "user_category_shares": (profiles.user_category_shares, profiles_sql.USER_CATEGORY_SHARES),
    "brand_category_shares": (profiles.brand_category_shares, profiles_sql.BRAND_CATEGORY_SHARES),
    "user_category_features": (profiles.user_category_features, profiles_sql.USER_CATEGORY_FEATURES),
    "brand_category_features": (profiles.brand_category_features, profiles_sql.BRAND_CATEGORY_FEATURES),
    "user_features_saved_vocabulary": (profiles.user_features_saved_vocabulary,
                                       profiles_sql.USER_FEATURES_SAVED_VOCABULARY),
    "preference_labels": (training.preference_labels, profiles_sql.PREFERENCE_LABELS),
    "labelled_pairs": (training.labelled_pairs, profiles_sql.LABELLED_PAIRS),
    "candidate_brand_tokens": (training.candidate_brand_tokens, profiles_sql.CANDIDATE_BRAND_TOKENS),
    "candidate_scoring_vectors": (training.candidate_scoring_vectors, profiles_sql.CANDIDATE_SCORING_VECTORS),
    "fixed_fm_margins": (training.fixed_fm_margins, profiles_sql.FIXED_FM_MARGINS),
    "fixed_fm_probabilities": (training.fixed_fm_probabilities, profiles_sql.FIXED_FM_PROBABILITIES),
    "fixed_fm_auc": (training.fixed_fm_auc, profiles_sql.FIXED_FM_AUC),
    "rerank_ranked_fixed_model": (reranking.rerank_ranked_fixed_model, profiles_sql.RERANK_RANKED_FIXED_MODEL),
    "brand_reranked_list_fixed_model": (reranking.brand_reranked_list_fixed_model,
                                        profiles_sql.BRAND_RERANKED_LIST_FIXED_MODEL),
    "top_brand_fixed_model": (reranking.top_brand_fixed_model, profiles_sql.TOP_BRAND_FIXED_MODEL),
    "rerank_recall_list_fixed_model": (reranking.rerank_recall_list_fixed_model,
                                       profiles_sql.RERANK_RECALL_LIST_FIXED_MODEL),
    "rerank_from_saved_bundle": (reranking.rerank_from_saved_bundle, profiles_sql.RERANK_FROM_SAVED_BUNDLE),
    "recall_rerank_overlap": (reranking.recall_rerank_overlap, profiles_sql.RECALL_RERANK_OVERLAP),
    "candidate_scoring_coverage": (reranking.candidate_scoring_coverage, profiles_sql.CANDIDATE_SCORING_COVERAGE),
    "ingest_shop_events": (event_jobs.ingest_shop_events, event_sql.INGEST_SHOP_EVENTS),
    "quarantined_events": (event_jobs.quarantined_events, event_sql.QUARANTINED_EVENTS),
    "daily_user_brand_rollup": (event_jobs.daily_user_brand_rollup, event_sql.DAILY_USER_BRAND_ROLLUP),
    "daily_user_category_rollup": (event_jobs.daily_user_category_rollup, event_sql.DAILY_USER_CATEGORY_ROLLUP),
    "daily_user_product_rollup": (event_jobs.daily_user_product_rollup, event_sql.DAILY_USER_PRODUCT_ROLLUP),
    "daily_brand_rollup": (event_jobs.daily_brand_rollup, event_sql.DAILY_BRAND_ROLLUP),
    "daily_rollup_day_rerun": (event_jobs.daily_rollup_day_rerun, event_sql.DAILY_ROLLUP_DAY_RERUN),
    "brand_statistics": (event_jobs.brand_statistics, event_sql.BRAND_STATISTICS),
    "short_term_dwell": (event_jobs.short_term_dwell, event_sql.SHORT_TERM_DWELL),
    "eligible_brands": (event_jobs.eligible_brands, event_sql.ELIGIBLE_BRANDS),
    "eligible_users": (event_jobs.eligible_users, event_sql.ELIGIBLE_USERS),
    "svdpp_training_matrix": (event_jobs.svdpp_training_matrix, event_sql.SVDPP_TRAINING_MATRIX),
    "counter_log_reconciliation": (event_jobs.counter_log_reconciliation, event_sql.COUNTER_LOG_RECONCILIATION),
    "user_brand_totals_upsert": (event_jobs.user_brand_totals_upsert, event_sql.USER_BRAND_TOTALS_UPSERT),
    "streaming_event_ingest": (stream_jobs.streaming_event_ingest, event_sql.STREAMING_EVENT_INGEST),
    "streaming_daily_brand_views": (stream_jobs.streaming_daily_brand_views, event_sql.STREAMING_DAILY_BRAND_VIEWS),
    "similar_brands": (insights.similar_brands, insight_sql.SIMILAR_BRANDS),
    "dwell_before_order": (insights.dwell_before_order, insight_sql.DWELL_BEFORE_ORDER),
    "recall_backtest": (insights.recall_backtest, insight_sql.RECALL_BACKTEST),
    "streaming_recent_brands": (stream_jobs.streaming_recent_brands, insight_sql.STREAMING_RECENT_BRANDS),
    "streaming_weekly_dwell": (stream_jobs.streaming_weekly_dwell, event_sql.STREAMING_WEEKLY_DWELL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, tables):
    from tests.conftest import data_dir
    folder = data_dir(tables)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql, digits=12)


@pytest.mark.parametrize("job, sql", [(event_jobs.eligible_brands, event_sql.ELIGIBLE_BRANDS),
                                      (event_jobs.eligible_users, event_sql.ELIGIBLE_USERS),
                                      (lambda spark, folder, min_visitors: event_jobs.matrix(Tables(spark, folder), min_visitors=min_visitors),
                                       event_sql.SVDPP_TRAINING_MATRIX)], ids=["brands", "users", "matrix"])
def test_eligibility_with_a_threshold_that_leaves_rows(spark, sf001, job, sql):
    limits = {} if job is event_jobs.eligible_users else {"min_visitors": 40}
    found = job(spark, sf001, **limits)
    assert not found.isEmpty()
    assert_same(found, duck(sf001), sql.replace("count(*) >= 1000", "count(*) >= 40"), digits=12)
