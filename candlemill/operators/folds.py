"""Expanding-window cross-validation: each fold trains on earlier rows and validates on later ones.

Rows aren't duplicated per fold. Each is assigned a ``segment``: fold ``i`` trains on segments 0 to
``i`` and validates on segment ``i + 1``. With ``n`` rows and ``k`` folds, the last ``k`` segments
contain ``n // (k + 1)`` rows each and the first contains the rest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.lookups import Lookup
from candlemill.operators.scaling import fit_scaler
from candlemill.operators.series import PRECEDING_FRAME, BY_SYMBOL, with_row_position

N_FOLDS = 5


def time_series_split(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``pos``, ``n_rows`` and ``segment`` per symbol, dropping symbols with too few rows."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    segments_from_end = F.expr(
        f"(n_rows - 1 - pos) div greatest(n_rows div {n_folds + 1}, 1)"
    )
    segment = F.greatest(n_folds - segments_from_end, F.lit(0)).cast("int")
    eligible_df = with_row_position(df, BY_SYMBOL).where(F.col("n_rows") > n_folds)
    return eligible_df.withColumn("segment", segment)


def find_short_pairs(
    df: DataFrame, pairs: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return the ``pairs`` with too few rows in ``df`` to split, with ``n_rows`` (possibly 0)."""
    counts_df = df.select("symbol", F.lit(1).alias("n")).unionByName(
        pairs.select("symbol", F.lit(0).alias("n"))
    )
    return (
        counts_df.groupBy("symbol")
        .agg(F.sum("n").alias("n_rows"))
        .where(F.col("n_rows") <= n_folds)
    )


def describe_folds(segmented_df: DataFrame) -> DataFrame:
    """Return training and validation sizes, positive counts and time bounds per symbol and fold."""
    segments = segmented_df.groupBy("symbol", "segment").agg(
        F.count("*").alias("n_valid"),
        F.count_if(F.col("label") == 1).alias("n_valid_positive"),
        F.min("time").alias("valid_start"),
        F.max("time").alias("valid_end"),
    )
    train_window = (
        Window.partitionBy("symbol").orderBy("segment").rowsBetween(*PRECEDING_FRAME)
    )
    folds = segments.select(
        "symbol",
        (F.col("segment") - 1).alias("fold"),
        F.sum("n_valid").over(train_window).alias("n_train"),
        "n_valid",
        F.sum("n_valid_positive").over(train_window).alias("n_train_positive"),
        "n_valid_positive",
        F.max("valid_end").over(train_window).alias("train_end"),
        "valid_start",
        "valid_end",
    )
    return folds.where(F.col("fold") >= 0)


def fit_fold_scalers(unscaled: DataFrame, folds: DataFrame) -> DataFrame:
    """Compute scaler statistics per symbol and fold, using only rows up to its ``train_end``."""
    train_ends = Lookup.computed(folds.select("symbol", "fold", "train_end"))
    train_df = train_ends.join(unscaled, ["symbol"]).where(
        F.col("time") <= F.col("train_end")
    )
    return fit_scaler(train_df, by=["symbol", "fold"])
