"""DuckDB SQL reference queries for the evaluation jobs."""

from tillsight.plans.features_sql import MEDIAN_BIRTH_YEAR

# Exclude NaN explicitly: Parquet statistics omit it, and DuckDB drops range filters that the statistics satisfy.
_VALID_SCORES = (
    "SELECT * FROM logged_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)"
)


def build_evaluation_ctes(scores_sql: str = _VALID_SCORES) -> str:
    """Build the CTEs ``scored`` (labelled pairs), ``ranked`` (ranked pairs) and ``shopper`` (per-customer metrics)."""
    return f"""
    WITH scored AS (
        SELECT *, EXISTS (
            SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id AND p.product_id = s.product_id
            AND purchased_at >= TIMESTAMP '2017-01-01') AS bought
        FROM ({scores_sql}) s),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY model_name, customer_id ORDER BY score DESC, product_id) AS place,
               avg(bought::INT) OVER (PARTITION BY model_name, customer_id ORDER BY score DESC) AS own_precision,
               avg(bought::INT) OVER (PARTITION BY model_name ORDER BY score DESC) AS model_precision
        FROM scored),
    shopper AS (
        SELECT model_name, customer_id, count(*) AS pair_count, count(*) FILTER (bought) AS positive_count,
               avg(own_precision) FILTER (bought) AS avg_precision, min(place) FILTER (bought) AS best_place
        FROM ranked GROUP BY ALL)
    """


_VIEW_SCORES = """
SELECT 'views' AS model_name, customer_id, product_id, count(*) AS score FROM product_views GROUP BY ALL
"""
VIEW_COUNT_RANKING = f"""{build_evaluation_ctes(_VIEW_SCORES)}
SELECT coalesce(sum(pair_count), 0)::BIGINT AS pair_count, coalesce(sum(positive_count), 0)::BIGINT AS bought_pairs,
       count(avg_precision) AS buyers, avg(avg_precision) AS mean_ap
FROM shopper
"""

CORRECTED_SCORES = f"""
SELECT *, score * true_prior / nullif(score * true_prior + (1 - score) * (1 - true_prior), 0) AS purchase_probability
FROM (SELECT model_name, customer_id, product_id, score,
             (SELECT avg(purchased::INT) FROM labels_training) AS true_prior
      FROM ({_VALID_SCORES}))
"""

CUSTOMER_AVERAGE_PRECISION = (
    f"{build_evaluation_ctes()} SELECT * EXCLUDE (best_place) FROM shopper"
)

METRIC_REPORT = f"""{build_evaluation_ctes()}
SELECT model_name, count(*) AS pair_count, count(*) FILTER (bought) AS positive_count,
       (SELECT avg(avg_precision) FROM shopper WHERE shopper.model_name = ranked.model_name) AS mean_ap,
       avg(model_precision) FILTER (bought) AS avg_precision,
       coalesce(avg(bought::INT) FILTER (score > 0.5), 0) AS precision_score,
       coalesce(avg((score > 0.5)::INT) FILTER (bought), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
       avg((bought = (score > 0.5))::INT) AS accuracy,
       (avg((score > 0.5)::INT) FILTER (bought) + avg((score <= 0.5)::INT) FILTER (NOT bought)) / 2 AS threshold_auc
FROM ranked GROUP BY model_name
"""

METRIC_ROWS = f"""
SELECT model_name, metric, metric_value FROM ({METRIC_REPORT}) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (
    mean_ap, avg_precision, precision_score, recall_score, f1_score, accuracy, threshold_auc))
"""

# Compute ROC AUC from the Mann-Whitney U statistic, using mid-ranks for ties.
RANKING_AUC = f"""{build_evaluation_ctes()}
SELECT model_name,
       (avg(mid_rank) FILTER (bought) - (count(*) FILTER (bought) + 1) / 2) / nullif(count(*) FILTER (NOT bought), 0)
       AS roc_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM scored
      WINDOW rising AS (PARTITION BY model_name ORDER BY score))
GROUP BY ALL
"""

CONFUSION_MATRIX = f"""{build_evaluation_ctes()},
cells AS (
    SELECT model_name, unnest([true, true, false, false]) AS bought, unnest([true, false, true, false]) AS predicted
    FROM (SELECT DISTINCT model_name FROM scored))
SELECT cells.*, count(score) AS pair_count
FROM cells LEFT JOIN (SELECT *, score > 0.5 AS predicted FROM scored) USING (model_name, bought, predicted) GROUP BY ALL
"""

PRECISION_RECALL_CURVE = f"""{build_evaluation_ctes()}
SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, score AS threshold,
       model_precision AS precision_score,
       sum(bought::INT) OVER falling / sum(bought::INT) OVER (PARTITION BY model_name) AS recall_score
FROM ranked WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
QUALIFY score >= min(score) FILTER (bought) OVER (PARTITION BY model_name)
UNION ALL SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM scored WHERE bought
"""

_BIN_MEASURES = """count(*) AS pair_count, count(*) FILTER (bought) AS positive_count, avg(score) AS mean_score,
                   avg(bought::INT) AS actual_rate"""

QUANTILE_CALIBRATION = f"""{build_evaluation_ctes()},
cuts AS (
    SELECT model_name, list_transform(range(1, 100), lambda k: rising[(len(rising) - 1) * k // 100 + 1]) AS edges
    FROM (SELECT model_name, list(score ORDER BY score) AS rising FROM scored GROUP BY ALL))
SELECT model_name, bin_no, {_BIN_MEASURES}
FROM (SELECT *, (1 + len(list_filter(edges, lambda edge: edge < score)))::INT AS bin_no
      FROM scored JOIN cuts USING (model_name))
GROUP BY ALL
"""

UNIFORM_CALIBRATION = f"""{build_evaluation_ctes()}
SELECT model_name, 1 + (score > 0.2)::INT + (score > 0.4)::INT + (score > 0.6)::INT + (score > 0.8)::INT AS bin_no,
       {_BIN_MEASURES}
FROM scored GROUP BY ALL
"""

SCORE_BUCKETS = f"""{build_evaluation_ctes()}
SELECT model_name, floor(100 * score)::INT AS score_percent, count(*) AS pair_count, avg(bought::INT) AS actual_rate
FROM scored GROUP BY ALL
"""

MEAN_SCORE_BY_GROUP = f"""{build_evaluation_ctes()}
SELECT model_name, new_customer, bought, count(*) AS pair_count, avg(score) AS mean_score,
       max(overall) AS overall_mean_score
FROM (SELECT *, customer_id NOT IN (SELECT customer_id FROM customers) AS new_customer,
             avg(score) OVER (PARTITION BY model_name) AS overall
      FROM scored)
GROUP BY ALL
"""

TOP_PRODUCTS = f"""{build_evaluation_ctes()}
SELECT model_name, customer_id, place::INT AS place, product_id, score FROM ranked WHERE place <= 3
"""

BUYER_PAIRS = f"""{build_evaluation_ctes()}
SELECT model_name, customer_id, product_id, score, bought AS purchased FROM scored
QUALIFY bool_or(bought) OVER (PARTITION BY model_name, customer_id)
"""

CUSTOMER_HITS = f"""{build_evaluation_ctes()}
SELECT * EXCLUDE (avg_precision), best_place <= 3 AS hit FROM shopper WHERE positive_count > 0
"""

HIT_RATES = f"""{build_evaluation_ctes()}
SELECT model_name, {", ".join(f"avg((best_place <= {n})::INT) AS hit_at_{n}" for n in (1, 2, 3, 5, 10))}
FROM shopper GROUP BY ALL
"""

_GENDER = "CASE WHEN is_female THEN 'female' WHEN NOT is_female THEN 'male' END"
_COUNTRY = "coalesce(nullif(country, ''), 'Unknown')"

HIT_RATE_BY_SEGMENT = f"""{build_evaluation_ctes()}
SELECT model_name, segment, segment_value, count(*) AS buyers, avg((best_place <= 3)::INT) AS hit_rate,
       CASE segment WHEN 'gender' THEN true WHEN 'country' THEN buyers > 500
            ELSE buyers > 20 AND try_cast(segment_value AS INT) BETWEEN 1910 AND 2010 END AS reportable
FROM (SELECT *, unnest(['gender', 'country', 'birth_year']) AS segment,
             unnest([{_GENDER}, {_COUNTRY}, year_of_birth::VARCHAR]) AS segment_value
      FROM shopper JOIN customers USING (customer_id) WHERE positive_count > 0)
WHERE segment_value IS NOT NULL GROUP BY model_name, segment, segment_value
"""

PRECISION_BY_SEGMENT = f"""{build_evaluation_ctes()}
SELECT model_name, segment, segment_value, count(*) AS buyers, avg(avg_precision) AS mean_ap
FROM (SELECT *, unnest(['gender', 'country', 'birth_year']) AS segment, unnest([
          coalesce({_GENDER}, 'unknown'),
          if({_COUNTRY} IN ('UK', 'France', 'United States', 'Germany', 'Unknown'), {_COUNTRY}, 'Other'),
          coalesce(coalesce(year_of_birth, ({MEDIAN_BIRTH_YEAR}))::VARCHAR, 'unknown')]) AS segment_value
      FROM shopper LEFT JOIN customers USING (customer_id) WHERE positive_count > 0)
GROUP BY ALL
"""

HIT_MATRIX = f"""{build_evaluation_ctes()}
SELECT model_name, customer_id, list_resize(list(bought::INT ORDER BY place), 20, -1) AS hits
FROM ranked GROUP BY ALL HAVING bool_or(bought)
"""
