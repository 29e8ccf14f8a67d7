"""Newton step computation for penalised logistic regression.

Price and volume inputs are unscaled and nearly collinear, so gradient methods need hundreds of
passes over the data. Newton's method is insensitive to this ill-conditioning and needs only a few.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 2.0**-30


def loss_sums(
    x: np.ndarray, y: np.ndarray, centre: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the row count, positive count, log loss, gradient and Hessian as one vector.

    The vector can be summed across shards. The last weight is the intercept for inputs centred on
    ``centre``.
    """
    design = np.column_stack([x - centre, np.ones(len(y))])
    sign = 2.0 * y - 1
    margin = sign * (design @ weights)
    loss = np.logaddexp(0, -margin)
    error_prob = np.exp(-margin - loss)
    hessian = design.T @ (design * (error_prob * np.exp(-loss))[:, None])
    return np.concatenate(
        [[len(y), y.sum(), loss.sum()], -(sign * error_prob) @ design, hessian.ravel()]
    )


@dataclass
class Descent:
    """Optimiser state for one model.

    Call :meth:`advance` with the :func:`loss_sums` at ``trial`` until ``done`` is true. ``n_steps``
    counts accepted steps, excluding the initial evaluation and rejected trial points.
    """

    c: float
    l1: bool
    centre: np.ndarray
    weights: np.ndarray
    direction: np.ndarray
    objective: float = np.inf
    promised: float = 0.0
    step: float = 1.0
    n_rows: int = 0
    n_positive: int = 0
    n_steps: int = 0
    done: bool = False

    @classmethod
    def starting_at(
        cls,
        c: float,
        l1: bool,
        centre: np.ndarray,
        weights: np.ndarray,
        n_steps: int = 0,
    ) -> "Descent":
        return cls(c, l1, centre, weights, np.zeros(len(weights)), n_steps=n_steps)

    @property
    def trial(self) -> np.ndarray:
        return np.add(self.weights, np.multiply(self.step, self.direction))

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration of Newton's method with backtracking line search.

        If the objective decreased sufficiently, accept the trial point and compute the next search
        direction. Otherwise, halve the step size.
        """
        trial = self.trial
        size = len(trial)
        self.n_rows, self.n_positive = int(sums[0]), int(sums[1])
        if self.n_positive in (0, self.n_rows):
            self.weights, self.done = np.zeros(size), True
            return
        objective = self.c * sums[2] + self._penalty(trial)
        if (
            not objective
            <= self.objective - _SUFFICIENT_DECREASE * self.step * self.promised
        ):
            self.step /= 2
            self.done = self.step < _MIN_STEP_SIZE
            return

        gradient = self.c * sums[3 : 3 + size]
        hessian = self.c * sums[3 + size :].reshape(size, -1)
        penalty_mask = np.append(np.ones(size - 1), 0.0)
        if self.l1:
            target = _lasso(hessian, gradient, trial, penalty_mask)
        else:
            target = trial - _solve(
                hessian + np.diag(penalty_mask), gradient + penalty_mask * trial
            )
        self.n_steps += int(np.isfinite(self.objective))
        self.weights, self.objective = trial, objective
        self.direction, self.step = target - trial, 1.0
        self.promised = (
            self._penalty(trial) - self._penalty(target) - gradient @ self.direction
        )
        self.done = bool(self.promised <= _TOLERANCE * objective)

    def _penalty(self, weights: np.ndarray) -> float:
        return (
            np.abs(weights[:-1]).sum() if self.l1 else weights[:-1] @ weights[:-1] / 2
        )


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a linear system scaled to a unit diagonal, with a small ridge term for collinearity."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    scaled_matrix = matrix / np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    return np.linalg.solve(scaled_matrix, vector / scale) / scale


def _lasso(
    hessian: np.ndarray,
    gradient: np.ndarray,
    start: np.ndarray,
    penalty_mask: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic model around ``start`` plus the L1 penalty, producing exact zeros.

    Uses feature-sign search (Lee, Battle, Raina and Ng, 2007).
    """

    def compute_objective(point: np.ndarray) -> float:
        delta = point - start
        return (
            gradient @ delta
            + delta @ hessian @ delta / 2
            + penalty_mask @ np.abs(point)
        )

    point, active_set_solved = start, False
    for _ in range(20 * len(start)):
        current_grad = gradient + hessian @ (point - start)
        signs = np.sign(point) * penalty_mask
        active = (point != 0) | (penalty_mask == 0)
        if active_set_solved:
            entering_idx = np.argmax(np.abs(current_grad) * ~active)
            if active[entering_idx] or abs(current_grad[entering_idx]) <= 1 + 1e-9:
                break
            signs[entering_idx], active[entering_idx] = (
                -np.sign(current_grad[entering_idx]),
                True,
            )
        delta = np.zeros(len(point))
        delta[active] = -_solve(
            hessian[np.ix_(active, active)], (current_grad + signs)[active]
        )
        trial_points = [point + delta]
        for crossing_idx in np.flatnonzero(penalty_mask * point * trial_points[0] < 0):
            trial_points.append(
                point - delta * (point[crossing_idx] / delta[crossing_idx])
            )
            trial_points[-1][crossing_idx] = 0
        point, active_set_solved = (
            min(trial_points, key=compute_objective),
            len(trial_points) == 1,
        )
    return point
