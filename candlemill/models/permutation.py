"""Model-agnostic permutation importance: the drop in score when an input is permuted.

Split gains apply only to trees and reflect what a model used in training. Permutation importance
(Breiman, 2001) needs only predictions, so it can measure which inputs help on held-out data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import round_for_comparison
from candlemill.models.candidates import DEFAULT_SEED
from candlemill.models.search import Model
from candlemill.operators.lookups import Lookup
from candlemill.operators.metrics import Scorer, apply_scorer, predicted_class
from candlemill.schemas import MODEL_INPUTS

N_REPEATS = 3
LOT_ROWS = 4_096
VARIANT_KEYS = ("symbol", "repeat", "input_no")
# The ``input_no`` of the unpermuted baseline rows.
BASELINE_INPUT_NO = -1


def build_permuted_variants(
    df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    n_repeats: int = N_REPEATS,
    seed: int = DEFAULT_SEED,
    lot_rows: int = LOT_ROWS,
) -> DataFrame:
    """Return one split's original rows plus a permuted copy per ``repeat`` and ``input_no``.

    Each symbol's rows are hashed into buckets of about ``lot_rows`` rows. Each row takes its value
    from the next row of its bucket in hash order, wrapping around at the end. This keeps values
    within their symbol, avoids sorting a whole symbol in one task, and needs only one shuffle for
    all inputs. ``df`` is scanned twice.
    """
    if n_repeats < 1 or not inputs:
        raise ValueError("give one or more inputs and one or more repeats")
    n_buckets = F.ceil(F.count("*") / lot_rows).alias("_n_lots")
    joined_df = Lookup.computed(df.groupBy("symbol").agg(n_buckets)).join(
        df, ["symbol"]
    )
    repeated_df = joined_df.withColumn(
        "repeat", F.explode(F.lit(list(range(n_repeats))))
    )
    row_hash = F.xxhash64(F.lit(seed), "repeat", "symbol", "time")
    window = Window.partitionBy(
        "symbol", "repeat", F.pmod(row_hash, "_n_lots")
    ).orderBy(row_hash, "time")
    values = F.struct(*inputs)
    next_values = F.coalesce(F.lead(values).over(window), F.first(values).over(window))

    first_variant = F.when(F.col("repeat") == 0, BASELINE_INPUT_NO).otherwise(0)
    input_no = F.explode(F.sequence(first_variant, F.lit(len(inputs) - 1)))
    variants = repeated_df.withColumn("_donor", next_values).withColumn(
        "input_no", input_no
    )

    def permute_input(index: int, name: str) -> Column:
        return F.when(F.col("input_no") == index, F.col("_donor")[name]).otherwise(
            F.col(name)
        )

    permuted_df = variants.withColumns(
        {name: permute_input(i, name) for i, name in enumerate(inputs)}
    )
    return permuted_df.select(*df.columns, "repeat", "input_no")


def predict_variants(model: Model, variants: DataFrame) -> DataFrame:
    """Score the output of :func:`build_permuted_variants` in a single model call.

    Returns the columns that a scorer requires.
    """
    # Models identify rows by series and time, so treat each variant as a separate series.
    scored_df = model.score(
        variants.withColumn("split", F.concat_ws("/", "repeat", "input_no"))
    )
    if "prediction" not in scored_df.columns:
        scored_df = scored_df.withColumn("prediction", predicted_class("probability"))
    score = F.col("probability").alias("score")
    return scored_df.select(*VARIANT_KEYS, "time", "label", "prediction", score)


def compute_permutation_importance(
    predictions: DataFrame, scorer: Scorer, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute ``importance``, the mean drop from ``intact_score``, per symbol and ``feature``.

    ``spread`` is the standard deviation of the drop across repeats. ``rank`` starts at 1, with ties
    broken by input order. All of these are null where the scorer returns no score.
    """
    symbol_window = Window.partitionBy("symbol")
    score = F.col("score")
    baseline_score = F.max(F.when(F.col("input_no") == BASELINE_INPUT_NO, score)).over(
        symbol_window
    )
    scores = apply_scorer(scorer, predictions, VARIANT_KEYS).withColumn(
        "intact_score", baseline_score
    )
    drop = F.col("intact_score") - score
    importance_df = (
        scores.where(F.col("input_no") != BASELINE_INPUT_NO)
        .groupBy("symbol", "input_no", "intact_score")
        .agg(
            round_for_comparison(F.avg(drop)).alias("importance"),
            F.stddev_pop(drop).alias("spread"),
        )
    )
    rank = F.row_number().over(symbol_window.orderBy(F.desc("importance"), "input_no"))
    return importance_df.select(
        "symbol",
        F.get(F.lit(list(inputs)), "input_no").alias("feature"),
        *("input_no", "intact_score", "importance", "spread"),
        F.when(F.isnotnull("importance"), rank).alias("rank"),
    )
