"""Permutation feature importance of a fitted model, evaluated on holdout data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from candlemill.models.candidates import DEFAULT_SEED
from candlemill.models.permutation import (
    N_REPEATS,
    predict_variants,
    compute_permutation_importance,
    build_permuted_variants,
)
from candlemill.models.search import Model
from candlemill.operators.metrics import Scorer, roc_auc, make_scorer
from candlemill.operators.selection import filter_holdout
from candlemill.schemas import MODEL_INPUTS
from candlemill.sources.folders import scratch_folder
from candlemill.sources.tables import save_table

# Each variant of a pair is its own group, so even the largest pair is spread across many groups.
AUC_SCORER = make_scorer(partial(roc_auc, many_groups=True), "auc")


def rank_inputs_on_holdout(
    model: Model,
    features: DataFrame,
    output: str,
    scorer: Scorer = AUC_SCORER,
    inputs: Sequence[str] = MODEL_INPUTS,
    n_repeats: int = N_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank each pair's ``inputs`` by the drop in holdout score when each input is permuted.

    Accepts any model returned by ``load_model`` and any scorer supported by a search. Writes
    ``holdout_importances``, omitting pairs with no holdout rows or no model.

    Interpret correlated inputs with care. Permuting one of the OHLC prices produces impossible
    bars, so all four rank highly for a model that relies on their relative values.
    """
    variants = build_permuted_variants(
        filter_holdout(features), inputs, n_repeats, seed
    )
    with scratch_folder(features.sparkSession, "variants") as temp_dir:
        predictions = save_table(
            predict_variants(model, variants), temp_dir, "predictions"
        )
        return save_table(
            compute_permutation_importance(predictions, scorer, inputs),
            output,
            "holdout_importances",
        )
