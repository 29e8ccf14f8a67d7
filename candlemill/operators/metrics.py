"""Grouped classification metrics over rows with a ``label`` and a ``score``.

Rows with a null score are excluded from the metrics, but their group is still reported.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import is_finite
from candlemill.operators.folds import N_FOLDS
from candlemill.operators.series import CUMULATIVE_FRAME

CANDIDATE_KEYS = ("symbol", "family", "candidate")
FOLD_KEYS = (*CANDIDATE_KEYS, "fold")

DECISION_THRESHOLD = 0.5
# Mean scores this close count as tied, so that summation order does not affect model selection.
TIE_TOLERANCE = 1e-12
_MIN_PROBABILITY = 1e-15

# Returns one row per group of predictions, with a ``score`` (higher is better) and any extra columns.
Scorer = Callable[[DataFrame, Sequence[str]], DataFrame]


def clean_predictions(validation_log: DataFrame) -> DataFrame:
    """Deduplicate a validation log, nulling the score where the score or label is invalid."""
    is_valid = is_finite("score") & F.col("label").isin(0, 1)
    cleaned_df = validation_log.withColumn("score", F.when(is_valid, F.col("score")))
    return cleaned_df.select(*FOLD_KEYS, "sample_id", "label", "score").distinct()


def predicted_class(score: Column | str) -> Column:
    """Return 1 if the probability of class 1 is strictly above 0.5, else 0; null for null."""
    probability = F.col(score) if isinstance(score, str) else score
    return (probability > DECISION_THRESHOLD).cast("int")


def compute_score_boundaries(scored: DataFrame) -> list[float]:
    """Estimate score boundaries for a few equal-size buckets per shuffle partition, in one scan."""
    n = 2 * int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    finite_scores = scored.select("score").where(is_finite("score"))
    return sorted(
        set(
            finite_scores.approxQuantile(
                "score", [i / n for i in range(1, n)], 0.25 / n
            )
        )
    )


def evaluate(
    scored: DataFrame,
    by: Sequence[str],
    cuts: list[float] | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Compute class and confusion counts, ``auc``, ``macro_f1`` and ``log_loss`` per group.

    All metrics are computed in one pass. The AUC is exact, and null with only one class. Rows are
    first aggregated by score, then bucketed by ``cuts``, which follow the score distribution.
    Concordant positive-negative pairs are counted within and then across buckets. The boundaries
    only balance the load, so if ``scored`` is expensive to compute, pass the
    :func:`compute_score_boundaries` of its source table.

    Pre-aggregation costs an extra shuffle, but prevents skew from a frequent score. Set
    ``many_groups`` to skip that shuffle when no group holds a large share of the rows.
    """
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    score = F.col("score")
    neg_log_probs = [
        -F.log(F.greatest(p, F.lit(_MIN_PROBABILITY))) for p in (score, 1 - score)
    ]
    additive_metrics = {
        "tp": positives * F.zeroifnull(predicted_class(score)),
        "fp": negatives * F.zeroifnull(predicted_class(score)),
        "log_loss": positives * neg_log_probs[0] + negatives * neg_log_probs[1],
    }
    sums = [F.sum(name).alias(name) for name in additive_metrics]
    cuts = compute_score_boundaries(scored) if cuts is None else cuts
    if many_groups:
        bucketed_counts = _tally(
            _with_score_bucket(scored, cuts).repartition("stretch", *by),
            ["stretch", *by],
        )
    else:
        bucketed_counts = _with_score_bucket(_tally(scored, by), cuts).repartition(
            "stretch", *by
        )
    score_metrics = bucketed_counts.withColumns(
        additive_metrics | {"wins": _tied_wins()}
    )
    bucket_metrics = _merge_score_ranges(
        score_metrics, ["stretch", *by], "score", *sums
    )
    group_metrics = _merge_score_ranges(
        bucket_metrics, by, "stretch", *sums
    ).withColumns(
        {
            "fn": positives - F.col("tp"),
            "tn": negatives - F.col("fp"),
            "auc": _auc(),
            "log_loss": F.try_divide("log_loss", positives + negatives),
        }
    )
    return group_metrics.withColumn("macro_f1", macro_f1_from_counts()).drop("wins")


def roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    cuts: list[float] | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Compute the class counts and exact ROC AUC per group, with ties counting as half."""
    return evaluate(scored, by, cuts, many_groups).select(
        *by, "n_positive", "n_negative", "auc"
    )


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], error: float = 0.002
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``error``, shuffling only a quantile sketch per class.

    Each class is represented by evenly spaced quantiles. The error in its CDF is then half a step
    plus the sketch's rank error, and the AUC error is at most the sum over both classes.
    """
    steps = round(2 / error)
    ranks = F.expr(f"array({', '.join(f'{(i + 0.5) / steps}d' for i in range(steps))})")
    sketches = (
        scored.dropna(subset=["score"])
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("score", ranks, 4 * steps).alias("cuts"),
        )
    )
    # Repeat the exact class counts on every quantile row to preserve them through the merge.
    class_labels = {"positives": 1, "negatives": 0}
    quantiles = sketches.select(*by, "label", "n", F.explode("cuts").alias("score"))
    class_counts = (
        F.expr(f"max(if(label = {label}, n, 0)) as {name}")
        for name, label in class_labels.items()
    )
    score_counts = _tally(quantiles.repartition(*by), by, *class_counts).withColumn(
        "wins", _tied_wins()
    )
    merged_df = _merge_score_ranges(
        score_counts, by, "score", *(F.max(name).alias(name) for name in class_labels)
    )
    return merged_df.select(*by, *class_labels, _auc()).toDF(
        *by, "n_positive", "n_negative", "auc"
    )


def macro_f1(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion counts and ``macro_f1`` per group.

    Macro F1 is the unweighted mean F1 of the classes present in the labels or predictions.
    """
    return _confusion_counts(scored, by, predicted_class("score")).withColumn(
        "macro_f1", macro_f1_from_counts()
    )


def macro_f1_from_counts(count: Callable[[str], Column] = F.col) -> Column:
    """Compute macro F1 from the ``count`` of ``tp``, ``fp``, ``fn`` and ``tn``; null if all are 0."""
    errors = count("fp") + count("fn")
    f1_pos, f1_neg = (
        F.try_divide(2 * count(name), 2 * count(name) + errors) for name in ("tp", "tn")
    )
    return F.coalesce((f1_pos + f1_neg) / 2, f1_pos, f1_neg)


def matthews_correlation(predicted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion counts and Matthews correlation coefficient (``score``) per group.

    The score is 0 if either ``prediction`` or ``label`` is constant.
    """
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    denominator = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    correlation = F.zeroifnull(F.try_divide(tp * tn - fp * fn, denominator))
    return _confusion_counts(predicted, by, F.col("prediction")).withColumn(
        "score", correlation
    )


def make_scorer(metric: Scorer, column: str) -> Scorer:
    """Wrap a metric such as :func:`roc_auc` as a scorer, using its ``column`` as the score."""
    return lambda predicted, by: metric(predicted, by).withColumnRenamed(
        column, "score"
    )


def apply_scorer(scorer: Scorer, predicted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a scorer, validate its columns, and cast ``score`` to double, replacing NaN with null."""
    scores = scorer(predicted, list(by))
    if not {*by, "score"} <= set(scores.columns):
        raise ValueError(
            "the scorer must return the columns that it groups by, and a score"
        )
    return scores.withColumn(
        "score", F.nanvl(F.col("score").cast("double"), F.lit(None))
    )


def collect_by_fold(value_col: str, n_folds: int = N_FOLDS) -> Column:
    """Aggregate a column's values into an array in fold order, with null for a missing fold."""
    return F.array(*_fold_values(value_col, n_folds))


def fold_mean(value_col: str, n_folds: int = N_FOLDS) -> Column:
    """Aggregate a column to its unweighted mean across folds; null if any is null or missing."""
    return sum(_fold_values(value_col, n_folds)) / n_folds


def cv_summary(
    validation_log: DataFrame, n_folds: int = N_FOLDS, cuts: list[float] | None = None
) -> DataFrame:
    """Summarize a cleaned log per candidate: non-empty folds, fold AUCs, mean AUC and mean F1."""
    fold_metrics = evaluate(validation_log, FOLD_KEYS, cuts)
    has_examples = F.col("fold").between(0, n_folds - 1) & F.col("macro_f1").isNotNull()
    return fold_metrics.groupBy(*CANDIDATE_KEYS).agg(
        F.count_if(has_examples).cast("int").alias("n_folds"),
        collect_by_fold("auc", n_folds).alias("fold_auc"),
        fold_mean("auc", n_folds).alias("mean_auc"),
        fold_mean("macro_f1", n_folds).alias("mean_f1"),
    )


def mark_best(
    summary: DataFrame,
    by: Sequence[str],
    order_col: str = "candidate",
    merit: str = "mean_score",
    tie: float = TIE_TOLERANCE,
) -> DataFrame:
    """Add ``is_best`` to flag the row with the highest ``merit`` in each group.

    Values within ``tie`` of the maximum count as tied. The lowest ``order_col`` breaks ties.
    """
    group_window = Window.partitionBy(*by)
    is_top_score = F.col(merit) >= F.max(merit).over(group_window) - tie
    candidates = summary.withColumn(
        "_contender", F.when(is_top_score, F.col(order_col))
    )
    is_best = F.col(order_col).eqNullSafe(F.min("_contender").over(group_window))
    return candidates.select(*summary.columns, is_best.alias("is_best"))


def best_candidate(fold_f1: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Select the best of the ``n_eligible`` candidates scored on all folds, per symbol and family."""
    family_keys = ["symbol", "family"]
    means = fold_f1.groupBy(*CANDIDATE_KEYS).agg(
        fold_mean("macro_f1", n_folds).alias("mean_score")
    )
    n_eligible = (
        F.count("mean_score").over(Window.partitionBy(*family_keys)).cast("int")
    )
    best_df = mark_best(means.withColumn("n_eligible", n_eligible), family_keys).where(
        "is_best"
    )
    return best_df.select(
        *CANDIDATE_KEYS, F.col("mean_score").alias("mean_f1"), "n_eligible"
    )


def _confusion_counts(df: DataFrame, by: Sequence[str], predicted: Column) -> DataFrame:
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = (
        F.count_if((predicted == prediction) & (F.col("label") == label)).alias(name)
        for name, (prediction, label) in cells.items()
    )
    return df.groupBy(*by).agg(*counts)


def _fold_values(value_col: str, n_folds: int) -> list[Column]:
    return [
        F.expr(f"max(if(fold = {fold}, {value_col}, null))") for fold in range(n_folds)
    ]


def _with_score_bucket(df: DataFrame, cuts: list[float]) -> DataFrame:
    """Add bucket index ``stretch``, the count of ``cuts`` below the score, by unrolled binary search."""
    boundaries = F.from_json(F.lit(json.dumps(cuts)), "array<double>")
    df = df.withColumn("stretch", F.lit(0))
    bucket = F.col("stretch")
    for bit in reversed(range(len(cuts).bit_length())):
        exceeds_boundary = F.get(boundaries, bucket + (2**bit - 1)) < F.col("score")
        df = df.withColumn(
            "stretch", F.when(exceeds_boundary, bucket + 2**bit).otherwise(bucket)
        )
    return df


def _tally(scored: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Count the examples of each class per group and score."""
    counts = (
        F.count(F.when(F.col("label") == label, F.col("score"))).alias(name)
        for name, label in (("n_positive", 1), ("n_negative", 0))
    )
    return scored.groupBy(*by, "score").agg(*counts, *extra_aggs)


def _merge_score_ranges(
    range_counts: DataFrame, by: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge score range counts. Each range's positives outrank the negatives of all lower ranges."""
    cumulative_window = (
        Window.partitionBy(*by).orderBy(order_col).rowsBetween(*CUMULATIVE_FRAME)
    )
    negatives_below = F.sum("n_negative").over(cumulative_window) - F.col("n_negative")
    concordant_pairs = (
        F.col("wins") + F.col("n_positive").cast("double") * negatives_below
    )
    sums = (F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
    return (
        range_counts.withColumn("wins", concordant_pairs)
        .groupBy(*by)
        .agg(*sums, *extra_aggs)
    )


def _n_comparisons() -> Column:
    return F.col("n_positive").cast("double") * F.col("n_negative")


def _tied_wins() -> Column:
    return _n_comparisons() / 2


def _auc() -> Column:
    return F.try_divide("wins", _n_comparisons())
