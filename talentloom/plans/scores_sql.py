"""DuckDB reference queries for the blending and evaluation jobs."""

from talentloom.plans.career_sql import LATEST_POSITION
from talentloom.plans.profiles_sql import SUMMARY_STATS_SQL, histogram_sql


def _auc_sql(relation: str, score_col: str, group_by: str) -> str:
    """Build a subquery that computes AUC per group from the rank sum of the positives (Mann-Whitney U)."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
               (sum(midrank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col})
                        + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS midrank
              FROM {relation})
        GROUP BY {group_by})"""


def _with_overall_scope_sql(relation: str) -> str:
    return f"""(
        SELECT 'category' AS scope, * FROM {relation}
        UNION ALL SELECT 'all', * REPLACE ('all' AS category) FROM {relation})"""


_LABELLED_SCORES = (
    "(SELECT * FROM run_scores JOIN train_pairs USING (employee_id, category))"
)

BLEND_SCORES = """
SELECT employee_id, category, folds_logloss, score_logloss, coalesce(folds_auc, 0) AS folds_auc, score_auc,
       (score_logloss + score_auc) / 2 AS blended
FROM (SELECT employee_id, category, count(*) AS folds_logloss, avg(prediction) AS score_logloss
      FROM run_scores WHERE run_name = 'trees_logloss' GROUP BY ALL)
LEFT JOIN (SELECT employee_id, category, count(*) AS folds_auc, avg(prediction) AS score_auc
           FROM run_scores WHERE run_name = 'trees_auc' GROUP BY ALL) USING (employee_id, category)
"""

_TEST_PAIR_SCORES = f"(SELECT * FROM test_pairs LEFT JOIN ({BLEND_SCORES}) USING (employee_id, category))"

EXPORT_SUBMISSION = f"SELECT row_number() OVER (ORDER BY row_no) AS line_no, blended AS target FROM {_TEST_PAIR_SCORES}"

LOGIT_PROBABILITIES = """
SELECT *, avg(probability) OVER (PARTITION BY employee_id, category) AS pair_mean
FROM (SELECT employee_id, category, fold, (1 + tanh((CAST(logit_1 AS DOUBLE) - logit_0) / 2)) / 2 AS probability
      FROM text_logits)
"""

POOLED_AUC = f"SELECT * FROM {_auc_sql(_LABELLED_SCORES, 'prediction', 'run_name')}"

CV_SUMMARY = f"""
SELECT run_name, fold, folds.positives + folds.negatives AS n_rows, folds.positives, folds.auc AS fold_auc,
       avg(folds.auc) OVER (PARTITION BY run_name) AS mean_auc,
       stddev_pop(folds.auc) OVER (PARTITION BY run_name) AS std_auc, pooled.auc AS pooled_auc
FROM {_auc_sql(_LABELLED_SCORES, "prediction", "run_name, fold")} AS folds JOIN ({POOLED_AUC}) AS pooled USING (run_name)
"""

AUC_BY_CATEGORY = f"SELECT * FROM {_auc_sql(_with_overall_scope_sql(_LABELLED_SCORES), 'prediction', 'run_name, scope, category')}"

BLEND_AUC_BY_CATEGORY = f"""
WITH labelled AS (SELECT * FROM train_pairs LEFT JOIN ({BLEND_SCORES}) USING (employee_id, category)),
scoped AS {_with_overall_scope_sql("labelled")},
used AS (SELECT * FROM scoped WHERE blended IS NOT NULL)
SELECT scope, category, scored, unscored, a.auc AS first_auc, b.auc AS second_auc, c.auc AS blend_auc
FROM (SELECT scope, category, count(blended) AS scored, count(*) - count(blended) AS unscored FROM scoped GROUP BY ALL)
LEFT JOIN {_auc_sql("used", "score_logloss", "scope, category")} AS a USING (scope, category)
LEFT JOIN {_auc_sql("used", "score_auc", "scope, category")} AS b USING (scope, category)
LEFT JOIN {_auc_sql("used", "blended", "scope, category")} AS c USING (scope, category)
"""

TEXT_FOLD_METRICS = f"""
WITH scored AS (
    SELECT fold, target, CAST(logit_1 AS DOUBLE) - logit_0 AS margin
    FROM text_logits JOIN train_pairs USING (employee_id, category))
SELECT fold, n_rows, flagged, auc, accuracy
FROM (SELECT fold, count(*) AS n_rows, count(*) FILTER (margin > 0) AS flagged,
             avg(CAST(CAST(margin > 0 AS INT) = target AS INT)) AS accuracy
      FROM scored GROUP BY fold)
JOIN {_auc_sql("scored", "margin", "fold")} USING (fold)
"""

SCORE_DISTRIBUTION = f"""
SELECT bin, lower_edge, upper_edge, n_rows AS n_pairs FROM ({histogram_sql(f"SELECT blended AS x FROM {_TEST_PAIR_SCORES}", 50)})
"""

SCORE_SUMMARY = " UNION ALL ".join(
    f"SELECT '{score_col}' AS score, {SUMMARY_STATS_SQL} FROM (SELECT {score_col} AS x FROM {_TEST_PAIR_SCORES})"
    for score_col in ("score_logloss", "score_auc", "blended")
)

TOP_CANDIDATES = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY blended DESC, employee_id) AS INT) AS place,
       employee_id, blended, job_title
FROM {_TEST_PAIR_SCORES} LEFT JOIN ({LATEST_POSITION}) USING (employee_id)
WHERE blended IS NOT NULL QUALIFY place <= 10
"""
