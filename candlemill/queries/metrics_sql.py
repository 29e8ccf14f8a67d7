"""Reference DuckDB SQL for the validation metric queries."""

_CLEAN_PREDICTIONS = """
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(score) AND label IN (0, 1) THEN score END AS score)
FROM fold_predictions
"""
_FOLD_KEYS = "symbol, family, candidate, fold"


def _roc_auc_sql(keys: str) -> str:
    """Build SQL for ROC AUC using the rank-sum formula, with average ranks for tied scores."""
    return f"""
    SELECT {keys}, count(score) FILTER (label = 1) AS n_positive,
        count(score) FILTER (label = 0) AS n_negative,
        (sum(mean_rank) FILTER (label = 1 AND score IS NOT NULL)
            - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank
          FROM ({_CLEAN_PREDICTIONS}))
    GROUP BY {keys}
    """


AUC_PER_FOLD = _roc_auc_sql(_FOLD_KEYS)
EXACT_POOLED_AUC = (
    f"FROM ({_roc_auc_sql('family, candidate')}) WHERE n_positive + n_negative > 0"
)

F1_PER_FOLD = f"""
SELECT {_FOLD_KEYS},
    count(*) FILTER (score > 0.5 AND label = 1) AS tp,
    count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
    count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
    list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)])
        AS macro_f1
FROM ({_CLEAN_PREDICTIONS}) GROUP BY {_FOLD_KEYS}
"""

CANDIDATE_SUMMARY = f"""
SELECT symbol, family, candidate, count(macro_f1) FILTER (fold BETWEEN 0 AND 4)::INT AS n_folds,
    [{", ".join(f"max(auc) FILTER (fold = {fold})" for fold in range(5))}] AS fold_auc,
    CASE WHEN list_count(fold_auc) = 5 THEN list_avg(fold_auc) END AS mean_auc,
    CASE WHEN n_folds = 5 THEN avg(macro_f1) FILTER (fold BETWEEN 0 AND 4) END AS mean_f1
FROM ({AUC_PER_FOLD}) JOIN ({F1_PER_FOLD}) USING ({_FOLD_KEYS}) GROUP BY symbol, family, candidate
"""

BEST_CANDIDATES = f"""
SELECT symbol, family, min(candidate) FILTER (leads) AS candidate,
    arg_min(mean_f1, candidate) FILTER (leads) AS mean_f1, count(*)::INT AS n_eligible
FROM (SELECT *, mean_f1 >= max(mean_f1) OVER (PARTITION BY symbol, family) - 1e-12 AS leads
      FROM ({CANDIDATE_SUMMARY}) WHERE n_folds = 5)
GROUP BY symbol, family
"""

TUNED_THRESHOLDS = f"""
WITH outcomes AS (
    SELECT {_FOLD_KEYS}, step,
        count(*) FILTER (score > step / 20 AND label = 1) AS tp,
        count(*) FILTER (score <= step / 20 AND label = 0) AS tn,
        count(score) - tp - tn AS errors
    FROM ({_CLEAN_PREDICTIONS}), range(1, 20) AS steps(step) GROUP BY {_FOLD_KEYS}, step
), pooled AS (
    SELECT *, sum(tp) OVER earlier AS past_tp, sum(tn) OVER earlier AS past_tn,
        sum(errors) OVER earlier AS past_errors,
        list_avg([2 * tp / nullif(2 * tp + errors, 0), 2 * tn / nullif(2 * tn + errors, 0)]) AS f1
    FROM outcomes
    WINDOW earlier AS (PARTITION BY symbol, family, candidate, step ORDER BY fold
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, max(f1) FILTER (step = 10) OVER (PARTITION BY {_FOLD_KEYS}) AS default_f1,
        list_avg([2 * past_tp / nullif(2 * past_tp + past_errors, 0),
                  2 * past_tn / nullif(2 * past_tn + past_errors, 0)]) AS earlier_f1
    FROM pooled
), leading_steps AS (
    FROM judged
    QUALIFY (earlier_f1 >= max(earlier_f1) OVER (PARTITION BY {_FOLD_KEYS}) - 1e-12) IS NOT FALSE
)
SELECT {_FOLD_KEYS}, step / 20 AS threshold, earlier_f1, f1 AS tuned_f1, default_f1
FROM leading_steps
QUALIFY row_number() OVER (PARTITION BY {_FOLD_KEYS} ORDER BY abs(step - 10), step) = 1
"""
