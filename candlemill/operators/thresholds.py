"""Decision threshold tuning without look-ahead bias.

Searches evaluate candidates at a threshold of 0.5. For a pair that rarely rises, a model may rank
bars well yet never reach that probability, so the threshold is worth tuning too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.metrics import (
    CANDIDATE_KEYS,
    FOLD_KEYS,
    macro_f1_from_counts,
    mark_best,
)

N_STEPS = 20


def threshold_sweep(
    scored: DataFrame, by: Sequence[str], n_steps: int = N_STEPS
) -> DataFrame:
    """Compute confusion counts and ``macro_f1`` per group at each threshold ``step / n_steps``.

    Scores strictly above a threshold predict 1, and null scores are ignored. All thresholds are
    counted in one aggregation, so each task shuffles one row per group regardless of group size.
    """
    if n_steps < 2 or n_steps % 2:
        raise ValueError(
            f"one half must be a step, so n_steps must be even, not {n_steps}"
        )

    def count_examples(label: int, condition: Column) -> Column:
        return F.count_if((F.col("label") == label) & condition)

    def build_confusion_counts(step: int) -> Column:
        tp, fp = (
            count_examples(label, F.col("score") > step / n_steps) for label in (1, 0)
        )
        positives, negatives = (
            count_examples(label, F.isnotnull("score")) for label in (1, 0)
        )
        fields = {
            "step": F.lit(step),
            "threshold": F.lit(step / n_steps),
            "tp": tp,
            "fp": fp,
        }
        fields |= {"fn": positives - tp, "tn": negatives - fp}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    counts = scored.groupBy(*by).agg(
        F.array(*map(build_confusion_counts, range(1, n_steps))).alias("outcomes")
    )
    return counts.select(*by, F.inline("outcomes")).withColumn(
        "macro_f1", macro_f1_from_counts()
    )


def tuned_thresholds(prediction_log: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Select the best ``threshold`` on earlier folds for each candidate and fold of a clean log.

    ``earlier_f1`` is its macro F1 on the pooled earlier folds, ``tuned_f1`` its macro F1 on the
    current fold, and ``default_f1`` the current fold's macro F1 at 0.5. Ties go to the threshold
    closest to 0.5, then to the lower one, so a fold without earlier examples defaults to 0.5.
    """
    fold_window = Window.partitionBy(*FOLD_KEYS)
    step_window = Window.partitionBy(*CANDIDATE_KEYS, "step").orderBy("fold")
    prior_folds = step_window.rowsBetween(Window.unboundedPreceding, -1)
    midpoint_distance = F.abs(2 * F.col("step") - n_steps)
    sweep = threshold_sweep(prediction_log, FOLD_KEYS, n_steps).repartition(
        *CANDIDATE_KEYS
    )
    evaluated = sweep.withColumn(
        "earlier_f1", macro_f1_from_counts(lambda count: F.sum(count).over(prior_folds))
    )
    thresholds = evaluated.withColumns(
        {
            "default_f1": F.max(F.when(midpoint_distance == 0, F.col("macro_f1"))).over(
                fold_window
            ),
            "merit": F.zeroifnull("earlier_f1"),
            "preference": midpoint_distance * n_steps + F.col("step"),
        }
    )
    best = mark_best(thresholds, FOLD_KEYS, "preference", "merit").where("is_best")
    tuned_f1 = F.col("macro_f1").alias("tuned_f1")
    return best.select(*FOLD_KEYS, "threshold", "earlier_f1", tuned_f1, "default_f1")
