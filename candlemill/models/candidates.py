"""Hyperparameters and search grids for the three classifier families."""

import itertools
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

DEFAULT_SEED = 7
MAX_DEPTH = 30


@dataclass(frozen=True)
class Logistic:
    """Logistic regression hyperparameters.

    The objective is ``c`` times the summed log loss plus an ``l1`` or halved ``l2`` penalty. The
    intercept is not penalised, and coefficients are penalised on the original feature scale.
    """

    family: ClassVar[str] = "logistic"
    schema: ClassVar[str] = "c double, penalty string"

    c: float = 1.0
    penalty: str = "l2"

    def __post_init__(self) -> None:
        if self.c <= 0 or self.penalty not in ("l1", "l2"):
            raise ValueError(f"c must be positive and the penalty l1 or l2: {self}")


@dataclass(frozen=True)
class RandomForest:
    """Random forest with bootstrap sampling and ``sqrt(n_features)`` candidate features per split.

    A ``max_depth`` of None uses the maximum supported depth, 30.
    """

    family: ClassVar[str] = "random_forest"
    schema: ClassVar[str] = "max_depth int, min_samples_leaf int, n_estimators int"

    max_depth: int | None = 5
    min_samples_leaf: int = 5
    n_estimators: int = 100

    def __post_init__(self) -> None:
        if min(self.depth, self.min_samples_leaf, self.n_estimators) < 1:
            raise ValueError(
                f"depth, leaf size and tree count must be positive: {self}"
            )
        _check_depth(self.depth)

    @property
    def depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with a logistic objective and no early stopping."""

    family: ClassVar[str] = "boosted_trees"
    schema: ClassVar[str] = "learning_rate double, max_depth int, n_estimators int"

    learning_rate: float = 0.1
    max_depth: int = 3
    n_estimators: int = 100

    def __post_init__(self) -> None:
        if (
            not 0 < self.learning_rate <= 1
            or min(self.max_depth, self.n_estimators) < 1
        ):
            raise ValueError(
                f"rate must lie in (0, 1], depth and rounds be positive: {self}"
            )
        _check_depth(self.max_depth)


def _check_depth(depth: int) -> None:
    if depth > MAX_DEPTH:
        raise ValueError(f"the depth must be at most {MAX_DEPTH}, not {depth}")


Ensemble = RandomForest | BoostedTrees
Candidate = Logistic | Ensemble


def grid(
    candidate_cls: type[Candidate], **param_grid: Sequence
) -> tuple[Candidate, ...]:
    """Return one candidate per parameter combination, with the last parameter varying fastest.

    Candidates are identified by their zero-based index in the result.
    """
    return tuple(
        candidate_cls(**dict(zip(param_grid, values)))
        for values in itertools.product(*param_grid.values())
    )


def candidate_to_json(candidate: Candidate) -> str:
    """Serialize a candidate's hyperparameters to JSON."""
    return json.dumps(asdict(candidate))


# Standard search grids for the three families.
LOGISTIC_GRID = grid(Logistic, c=(0.01, 0.1, 1.0, 10.0), penalty=("l1", "l2"))
FOREST_GRID = grid(
    RandomForest,
    max_depth=(3, 5, 10, None),
    min_samples_leaf=(1, 5, 10),
    n_estimators=(50, 100, 200),
)
BOOSTED_GRID = grid(
    BoostedTrees,
    learning_rate=(0.01, 0.1, 0.2),
    max_depth=(3, 5, 7),
    n_estimators=(50, 100, 200),
)
STANDARD_GRIDS = (LOGISTIC_GRID, FOREST_GRID, BOOSTED_GRID)

# One configuration per family, for comparing families across all pairs.
STANDARD_SETTINGS = (
    Logistic(),
    RandomForest(n_estimators=50),
    BoostedTrees(n_estimators=50),
)
