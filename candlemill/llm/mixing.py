"""Weighted source mixing by word count, using only built-in DataFrame functions.

Documents are ordered within each source by a seeded random key. Each source contributes as many
full epochs as fit its word budget, followed by a partial epoch in key order that stops exactly at
the budget. The cutoff is found with prefix sums over keys and sizes, so texts are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.skew import choose_range_size, with_exclusive_prefix_sum
from candlemill.llm.staging import materialise
from candlemill.llm.text import first_words, word_count
from candlemill.operators.lookups import Lookup

SEED = 42

Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def get_weight(source: Column) -> Column:
        source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with one cutoff row per source, created by :func:`plan_mixture`."""

    docs: DataFrame
    sizes: DataFrame
    cuts: Lookup
    seed: int

    def manifest(self) -> DataFrame:
        """Return each row's ``size``, source size, source ``target`` and sampled words (``taken``)."""
        sampled_words = F.col("epochs") * F.col("size") + _partial_epoch_words(
            F.col("size")
        )
        return self.cuts.join(self.sizes, ["origin"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "origin.source",
        )

    def documents(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the mixed corpus, repeating each row per sampled epoch (see ``epoch_column``).

        The document at a source's cutoff is truncated in its last epoch, and its ``n_chars`` is
        updated if that column exists. Documents without words are dropped.
        """
        docs = self.docs.drop(epoch_column) if epoch_column else self.docs
        epoch_cols = [F.col("epoch").alias(epoch_column)] if epoch_column else []
        text = F.col("row.text")
        rows = docs.select(*_get_sampling_keys(self.seed), F.struct("*").alias("row"))
        joined = self.cuts.join(rows.where(text.rlike(r"\S")), ["origin"])
        n_epochs = F.col("epochs") + (_partial_epoch_words(F.lit(1)) > 0).cast("long")
        exploded = joined.where(n_epochs > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), n_epochs.cast("int") - 1))
        )
        at_cutoff = (F.col("epoch") == F.col("epochs")) & (
            F.col("key") == F.col("cut_key")
        )
        truncated_text = first_words(text, F.col("cut_words"))
        truncated_row = F.col("row").withField("text", truncated_text)
        if "n_chars" in docs.columns:
            length = F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
            truncated_row = truncated_row.withField("n_chars", length)
        row = F.when(at_cutoff & (F.col("cut_words") < word_count(text)), truncated_row)
        return exploded.withColumn("row", row.otherwise(F.col("row"))).select(
            "row.*", *epoch_cols
        )


def plan_mixture(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int = SEED
) -> Mixture:
    """Allocate ``share`` times the total word count of ``docs`` across sources by ``weights``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight. Each source contributes exactly its target, rounded to a word.

    Null is treated as a separate source, null texts have no words, and sources without a positive
    weight contribute nothing. Rows with duplicate id and text are all counted; at the cutoff they
    split the remaining budget evenly, rounding down. Other columns are ignored, and an empty input
    produces an empty mixture.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share can't be negative, and there must be at least one epoch"
        )
    size = word_count("text").alias("size")
    sizes = materialise(docs.select("doc_id", *_get_sampling_keys(seed), size), "sizes")
    sources = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    weighted = sources.withColumn("weight", weights(F.col("origin.source")))
    budgets = Lookup.computed(
        _with_targets(weighted, share, max_epochs)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn("rest", F.expr("budget - epochs * source_size"))
    )
    cutoffs = budgets.table.join(_find_cut_points(sizes, budgets), "origin", "left")
    return Mixture(docs, sizes, Lookup.computed(cutoffs), seed)


def _get_sampling_keys(seed: int) -> tuple[Column, Column]:
    """Return the source as a null-safe struct join key, and a sampling key in [0, 2**63)."""
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    return F.struct("source").alias("origin"), key.alias("key")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column using the water-filling algorithm. Expects one row per source.

    Sources reach their limit in order of limit per unit of weight. Assuming that any prefix of this
    order is capped gives a lower bound on the words per unit of weight; the largest bound is exact.
    """
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    asc_window = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), "origin")
    global_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = (
        F.sum(limit).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - limit
    )
    desc_window = Window.orderBy(
        F.try_divide(limit, weight).desc_nulls_first(), F.desc("origin")
    )
    uncapped_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_bound = F.try_divide(
        F.sum("source_size").over(global_window) * float(share) - capped_words,
        uncapped_weight,
    )
    words_per_weight = F.coalesce(F.max("bound").over(global_window), F.lit(0.0))
    return (
        sources.withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("bound", lower_bound)
        .select(
            "origin",
            "source_size",
            "n_rows",
            F.least(limit, words_per_weight * weight).alias("target"),
        )
    )


def _find_cut_points(sizes: DataFrame, budgets: Lookup) -> DataFrame:
    """Return the ``cut_key`` that ends each source's partial epoch and that row's ``cut_words``.

    Keys are uniformly distributed, so equal-width key ranges are balanced. Larger sources are split
    into more ranges.
    """
    rows_per_range = choose_range_size(sizes.sparkSession, sizes.count())
    sizes_by_key = (
        budgets.join(sizes, ["origin"])
        .where("rest > 0")
        .groupBy("origin", "n_rows", "rest", "key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    )
    key_range = F.floor(
        F.col("key") / 2.0**63 * F.ceil(F.col("n_rows") / rows_per_range)
    )
    prefix_sums = with_exclusive_prefix_sum(
        sizes_by_key, ["origin"], key_range, ["key"], F.col("size")
    )
    return prefix_sums.where("before < rest and rest <= before + size").selectExpr(
        "origin", "key as cut_key", "(rest - before) div copies as cut_words"
    )


def _partial_epoch_words(size: Column) -> Column:
    """Return how many of a row's ``size`` words fall in its source's partial epoch."""
    words_at_cutoff = F.least(size, F.col("cut_words"))
    key, cut_key = F.col("key"), F.col("cut_key")
    return (
        F.when(key < cut_key, size).when(key == cut_key, words_at_cutoff).otherwise(0)
    )
