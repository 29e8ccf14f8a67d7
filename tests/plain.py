"""Single-machine reference implementations of the Spark operators, written for clarity only."""

import numpy as np
import pandas as pd

from candlemill.schemas import FEATURES


def exponential_average(values, span):
    averages = []
    for value in values:
        previous = averages[-1] if averages else value
        averages.append(previous + (value - previous) * 2 / (span + 1))
    return np.array(averages)


def rolling(values, window, agg_func):
    return np.array(
        [
            agg_func(values[i + 1 - window : i + 1]) if i + 1 >= window else np.nan
            for i in range(len(values))
        ]
    )


def indicators(bars):
    """Compute the ten features for one series. ``bars`` must be sorted by time."""
    close = bars["close"].to_numpy()
    volume = bars["volume"].to_numpy()
    change = np.diff(close, prepend=np.nan)
    log_return = np.diff(np.log(np.where(close > 0, close, np.nan)), prepend=np.nan)
    macd_line = exponential_average(close, 12) - exponential_average(close, 26)
    middle_band = rolling(close, 20, np.mean)
    stddev = rolling(close, 20, _sample_stddev)
    return bars.assign(
        log_return=log_return,
        sma_12=rolling(close, 12, np.mean),
        ema_12=exponential_average(close, 12),
        rsi_14=rolling(change, 14, _rsi),
        volatility_12=rolling(log_return, 12, _sample_stddev),
        atr_12=rolling((bars["high"] - bars["low"]).to_numpy(), 12, np.mean),
        obv=np.nancumsum(np.sign(change) * volume),
        macd_hist=macd_line - exponential_average(macd_line, 9),
        bb_upper=middle_band + 2 * stddev,
        bb_lower=middle_band - 2 * stddev,
    )


def with_forward_return(bars):
    df = indicators(bars)
    return df.assign(raw_forward_return=df["log_return"].shift(-1))


def scale_and_label(df, train_df, features=FEATURES):
    """Standardise and label :func:`with_forward_return` output using ``train_df`` statistics."""
    train_features = train_df[list(features)]
    mean = train_features.mean()
    scale = train_features.std(ddof=0).where(lambda stddev: stddev > 1e-9, 1)
    forward_return = (df["raw_forward_return"] - mean["log_return"]) / scale[
        "log_return"
    ]
    scaled = (df[list(features)] - mean) / scale
    return df.assign(
        **scaled,
        forward_return=forward_return,
        label=(forward_return > 0.001).astype(int),
    )


def apply_per_series(bars, func):
    groups = bars.sort_values("time").groupby(["symbol", "split"])
    return pd.concat(func(series) for _, series in groups)


def area_under_curve(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else np.nan


def macro_f1(labels, scores):
    labels, predictions = np.asarray(labels), np.asarray(scores) > 0.5
    per_class = [
        2
        * np.sum((labels == c) & (predictions == c))
        / (np.sum(labels == c) + np.sum(predictions == c))
        for c in {*labels, *predictions}
    ]
    return np.mean(per_class)


def log_loss(labels, probabilities):
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def logistic_objective(x, y, weights, candidate):
    """Return the regularised logistic loss. ``weights`` is ``[*coefficients, intercept]``."""
    coefs = np.asarray(weights[:-1])
    loss = np.logaddexp(0, (1 - 2 * y) * (x @ coefs + weights[-1])).sum()
    penalty = np.abs(coefs).sum() if candidate.penalty == "l1" else coefs @ coefs / 2
    return candidate.c * loss + penalty


def minimise_logistic_objective(x, y, candidate):
    """Return the minimum objective, using damped Newton steps with decreasing penalty smoothing."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(y))])
    inv_scale = np.append(1 / scale, 0)
    weights = np.zeros(design.shape[1])

    def compute_penalty_terms(w, smoothing):
        if candidate.penalty == "l2":
            return np.sum((inv_scale * w) ** 2) / 2, inv_scale**2 * w, inv_scale**2
        smooth_abs = np.hypot(inv_scale * w, smoothing)
        return (
            smooth_abs.sum(),
            inv_scale**2 * w / smooth_abs,
            (inv_scale * smoothing) ** 2 / smooth_abs**3,
        )

    def compute_objective(w, smoothing):
        loss = np.logaddexp(0, (1 - 2 * y) * (design @ w)).sum()
        return candidate.c * loss + compute_penalty_terms(w, smoothing)[0]

    for smoothing in np.repeat(10.0 ** -np.arange(9), 15):
        p = sigmoid(design @ weights)
        _, penalty_grad, penalty_hess = compute_penalty_terms(weights, smoothing)
        hessian = candidate.c * (design.T * (p * (1 - p))) @ design + np.diag(
            penalty_hess + 1e-12
        )
        step = np.linalg.solve(hessian, candidate.c * (p - y) @ design + penalty_grad)
        while compute_objective(weights - step, smoothing) > compute_objective(
            weights, smoothing
        ):
            step /= 2
        weights = weights - step
    return compute_objective(weights, 1e-30)


def quantile_bins(train, rows):
    """Assign each value in ``rows`` to one of 64 quantile bins fitted on ``train``."""
    edges = np.quantile(
        train.astype(np.float32), np.arange(1, 64) / 64, axis=0, method="lower"
    )
    return (rows.astype(np.float32)[:, None, :] > edges).sum(axis=1)


def fit_predict_tree(
    bins, stats, depth, l2_reg, min_leaf_size, get_features, node_id=1
):
    """Fit a decision tree and return its prediction for each row.

    Each node evaluates every split of the features in ``get_features(node_id)``.
    ``stats`` holds each row's target, weight and size; prediction-only rows have zeros.
    """

    def score_node(mask):
        target, weight, _ = stats[mask].sum(axis=0)
        return target**2 / (weight + l2_reg)

    best_score = score_node(slice(None)) * (1 + 1e-9)
    best_left = None
    for feature in sorted(get_features(node_id)) if depth else ():
        for threshold in np.unique(bins[stats[:, 2] > 0, feature]):
            left = bins[:, feature] <= threshold
            if min(stats[left, 2].sum(), stats[~left, 2].sum()) >= min_leaf_size:
                if score_node(left) + score_node(~left) > best_score:
                    best_score = score_node(left) + score_node(~left)
                    best_left = left
    values = np.full(len(bins), stats[:, 0].sum() / (stats[:, 1].sum() + l2_reg))
    for side, mask in enumerate(() if best_left is None else (best_left, ~best_left)):
        child_args = depth - 1, l2_reg, min_leaf_size, get_features, 2 * node_id + side
        values[mask] = fit_predict_tree(bins[mask], stats[mask], *child_args)
    return values


def boosted_probabilities(bins, y, is_train, candidate):
    """Return per-row probabilities after each round, with gradients quantised to steps of 2**-20."""
    scale = 2**20
    base_rate = y[is_train].mean()
    history = []
    margin = np.full(len(y), np.log(base_rate / (1 - base_rate)))
    features = range(bins.shape[1])
    for _ in range(candidate.n_estimators):
        p = sigmoid(margin)
        hessian = np.floor(p * (1 - p) * scale) + 1
        stats = (
            np.column_stack([np.rint((y - p) * scale), hessian, hessian])
            * is_train[:, None]
        )
        step = fit_predict_tree(
            bins, stats, candidate.max_depth, scale, scale, lambda _: features
        )
        margin = margin + candidate.learning_rate * step
        history.append(sigmoid(margin))
    return history


def fit_predict_gaussian_nb(x, y, rows):
    """Fit Gaussian naive Bayes on ``x`` and ``y``, then predict the class of each of ``rows``."""

    def joint_log_likelihood(x_class):
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        nll_terms = (rows - x_class.mean(axis=0)) ** 2 / variance + np.log(variance)
        return np.log(len(x_class)) - nll_terms.sum(axis=1) / 2

    return (joint_log_likelihood(x[y == 1]) > joint_log_likelihood(x[y == 0])).astype(
        int
    )


def hinge_objective(x, y, weights, l2_reg):
    """Return the L2-regularised hinge loss. ``weights`` is ``[*coefficients, intercept]``."""
    coefs = np.asarray(weights[:-1])
    loss = np.maximum(0, 1 - (2 * y - 1) * (x @ coefs + weights[-1])).mean()
    return loss + l2_reg * coefs @ coefs / 2


def minimise_hinge_objective(x, y, l2_reg):
    """Return the minimum objective, using majorisation-minimisation with a quadratic bound."""
    signed_design = np.column_stack([x, np.ones(len(y))]) * (2 * y - 1)[:, None]
    weights = np.zeros(signed_design.shape[1])
    penalty = np.diag([l2_reg] * x.shape[1] + [0])
    for _ in range(2_000):
        inv_residuals = 1 / np.maximum(np.abs(1 - signed_design @ weights), 1e-8)
        hessian = (signed_design.T * inv_residuals) @ signed_design + 2 * len(
            y
        ) * penalty
        weights = np.linalg.solve(hessian, signed_design.T @ (1 + inv_residuals))
    return hinge_objective(x, y, weights, l2_reg)


def compute_position_mask(signal, entry_level, exit_level):
    in_position = [False]
    for value in signal:
        in_position.append(
            True
            if value > entry_level
            else False if value < exit_level else in_position[-1]
        )
    return np.array(in_position[1:])


def _sample_stddev(values):
    return np.std(values, ddof=1)


def _rsi(changes):
    total_abs_change = np.abs(changes).sum()
    return (
        100 * changes[changes > 0].sum() / total_abs_change
        if total_abs_change > 0
        else np.nan
    )
