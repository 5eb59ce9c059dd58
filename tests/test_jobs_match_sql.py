"""Compare every job that can be expressed in SQL against its reference query, run in DuckDB."""

import pytest

from tests.support import assert_same_rows, executed_plans, run_sql
from tillsight.plans import (
    auditing,
    auditing_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    refreshing,
    refreshing_sql,
    sampling,
    sampling_sql,
)

JOBS = [
    (loading.load_purchase_exports, loading_sql.PURCHASE_EXPORT_ROWS),
    (loading.load_view_exports, loading_sql.VIEW_EXPORT_ROWS),
    (loading.clean_products, loading_sql.CLEAN_PRODUCTS),
    (loading.split_purchases_at_cutoff, loading_sql.PURCHASES_BY_PERIOD),
    (loading.compact_types, loading_sql.NARROW_TYPES),
    (auditing.integrity_audit, auditing_sql.MISSING_KEY_COUNTS),
    (auditing.split_leakage_audit, auditing_sql.SPLIT_LEAKAGE),
    (auditing.denormalise_labels, auditing_sql.DENORMALISED_LABELS),
    (auditing.label_view_nulls, auditing_sql.LABEL_VIEW_NULLS),
    (auditing.undated_product_sales, auditing_sql.UNDATED_PRODUCT_SALES),
    (auditing.undated_product_first_view, auditing_sql.UNDATED_PRODUCT_FIRST_VIEWS),
    (auditing.pair_timeline, auditing_sql.PAIR_TIMELINE),
    (exploration.exploration_report, exploration_sql.HEADLINE_FIGURES),
    (exploration.class_balance, exploration_sql.CLASS_BALANCE),
    (exploration.attribute_counts, exploration_sql.ATTRIBUTE_COUNTS),
    (exploration.top_categories_with_other, exploration_sql.TOP_CATEGORIES),
    (exploration.daily_sales, exploration_sql.DAILY_SALES),
    (exploration.weekday_seasonality, exploration_sql.WEEKDAY_SEASONALITY),
    (exploration.daily_top_discounts, exploration_sql.DAILY_TOP_DISCOUNTS),
    (exploration.discount_lifetimes, exploration_sql.DISCOUNT_LIFETIMES),
    (exploration.repeat_purchase_share, exploration_sql.REPEAT_PURCHASE_SHARES),
    (exploration.basket_size_distribution, exploration_sql.BASKET_SIZES),
    (exploration.brand_size_thresholds, exploration_sql.BRAND_SIZE_THRESHOLDS),
    (exploration.rolling_product_additions, exploration_sql.ROLLING_PRODUCT_ADDITIONS),
    (exploration.describe_numeric, exploration_sql.NUMERIC_SUMMARY),
    (exploration.price_density, exploration_sql.PRICE_DENSITY),
    (exploration.most_active, exploration_sql.MOST_ACTIVE),
    (exploration.activity_curve, exploration_sql.ACTIVITY_CURVE),
    (exploration.interaction_distribution, exploration_sql.INTERACTION_DISTRIBUTION),
    (exploration.repeat_view_distribution, exploration_sql.REPEAT_VIEW_DISTRIBUTION),
    (
        exploration.view_distribution_by_label,
        exploration_sql.VIEW_DISTRIBUTION_BY_LABEL,
    ),
    (exploration.conversion_by_view_count, exploration_sql.CONVERSION_BY_VIEW_COUNT),
    (exploration.views_per_customer_by_gender, exploration_sql.VIEWS_BY_GENDER),
    (exploration.purchase_variety, exploration_sql.PURCHASE_VARIETY),
    (features.build_initial_features, features_sql.INITIAL_FEATURES),
    (features.standardise_features, features_sql.STANDARDISED_FEATURES),
    (features.labelled_customer_profile, features_sql.CUSTOMER_PROFILE),
    (features.derive_outcome_labels, features_sql.OUTCOME_LABELS),
    (features.item_popularity, features_sql.ITEM_POPULARITY),
    (features.customer_totals, features_sql.CUSTOMER_TOTALS),
    (features.customer_affinity, features_sql.CUSTOMER_AFFINITY),
    (features.view_counts, features_sql.VIEW_COUNTS),
    (features.product_price_zscores, features_sql.PRICE_ZSCORES),
    (features.brand_type_profile, features_sql.BRAND_TYPE_PROFILE),
    (features.brand_female_share, features_sql.BRAND_FEMALE_SHARE),
    (features.type_indexes, features_sql.TYPE_INDEXES),
    (features.customer_type_spend, features_sql.TYPE_SPEND),
    (features.features_at_view_time, features_sql.FEATURES_AT_VIEW_TIME),
    (features.build_view_examples, features_sql.VIEW_EXAMPLES),
    (features.daily_brand_popularity, features_sql.DAILY_BRAND_POPULARITY),
    (sampling.quick_trial_rows, sampling_sql.FIRST_TRAINING_PAIRS),
    (evaluation.view_count_ranking, evaluation_sql.VIEW_COUNT_RANKING),
    (evaluation.correct_prior, evaluation_sql.CORRECTED_SCORES),
    (evaluation.customer_average_precision, evaluation_sql.CUSTOMER_AVERAGE_PRECISION),
    (evaluation.metric_report, evaluation_sql.METRIC_REPORT),
    (evaluation.metric_rows, evaluation_sql.METRIC_ROWS),
    (evaluation.ranking_auc, evaluation_sql.RANKING_AUC),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.precision_recall_curve, evaluation_sql.PRECISION_RECALL_CURVE),
    (evaluation.quantile_calibration, evaluation_sql.QUANTILE_CALIBRATION),
    (evaluation.uniform_calibration, evaluation_sql.UNIFORM_CALIBRATION),
    (evaluation.score_buckets, evaluation_sql.SCORE_BUCKETS),
    (evaluation.mean_score_by_group, evaluation_sql.MEAN_SCORE_BY_GROUP),
    (evaluation.top_products_per_customer, evaluation_sql.TOP_PRODUCTS),
    (evaluation.buyer_pairs, evaluation_sql.BUYER_PAIRS),
    (evaluation.customer_hits, evaluation_sql.CUSTOMER_HITS),
    (evaluation.top_n_hit_rates, evaluation_sql.HIT_RATES),
    (evaluation.hit_rate_by_segment, evaluation_sql.HIT_RATE_BY_SEGMENT),
    (evaluation.map_by_segment, evaluation_sql.PRECISION_BY_SEGMENT),
    (evaluation.ranked_hit_matrix, evaluation_sql.HIT_MATRIX),
    (refreshing.refresh_customer_features, refreshing_sql.CURRENT_CUSTOMER_FEATURES),
    (refreshing.refresh_item_popularity, refreshing_sql.CURRENT_ITEM_POPULARITY),
]

# Jobs with a separate code path for skewed groups.
SLICING_JOBS = [
    auditing.pair_timeline,
    exploration.activity_curve,
    exploration.describe_numeric,
    features.build_initial_features,
    features.customer_affinity,
    features.brand_type_profile,
    features.features_at_view_time,
    sampling.quick_trial_rows,
    evaluation.view_count_ranking,
    evaluation.metric_report,
    evaluation.precision_recall_curve,
    evaluation.quantile_calibration,
    evaluation.ranked_hit_matrix,
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, request, job, sql, tables):
    data_dir = request.getfixturevalue(tables)
    with executed_plans(spark) as operators:
        assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))
    assert operators and not [
        operator for operator in operators if operator.startswith(UNSCALABLE_OPERATORS)
    ]


@pytest.mark.parametrize("job", SLICING_JOBS)
def test_splitting_skewed_groups_preserves_results(
    spark, awkward_dir, tiny_slices, job
):
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, dict(JOBS)[job]))


@pytest.mark.parametrize(
    "job",
    [
        evaluation.metric_report,
        evaluation.quantile_calibration,
        evaluation.top_n_hit_rates,
    ],
)
def test_scores_are_scanned_once_with_skewed_groups(
    spark, awkward_dir, tiny_slices, job
):
    with executed_plans(spark) as operators:
        job(spark, awkward_dir).collect()
    assert (
        sum(
            operator.startswith("FileScan") and "model_name" in operator
            for operator in operators
        )
        == 1
    )
