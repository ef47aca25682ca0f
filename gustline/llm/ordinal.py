"""Sparse proportional-odds regression on an in-memory sample."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Small early steps select the few strong predictors. Larger later steps add rare, correlated
# words together, before any one of them can make the others look redundant.
_FEATURES_PER_STEP = (8, 8, 96, 48, 32, 32, 32)
_MIN_EVIDENCE = 16
_RIDGE = 0.01
_NEWTON_STEPS = 30
_CELLS_PER_CHUNK = 250_000


class SparseMatrix(NamedTuple):
    """The nonzero entries of a matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def chunks(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Iterate over the entries in chunks to limit memory use during aggregation."""
        return zip(
            *(
                np.array_split(array, len(array) // _CELLS_PER_CHUNK + 1)
                for array in self
            )
        )


def fit_sparse(
    x: SparseMatrix, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return its thresholds, sorted feature ids and their weights.

    `levels` must be consecutive integers starting at 0. Text features far outnumber sample rows,
    so forward selection adds a few at a time, and only while a score test finds them significant.
    """
    features = np.unique(x.columns)
    codes = np.concatenate(
        [features.searchsorted(c).astype(np.int32) for _, c, _ in x.chunks()]
    )
    design, selected = np.empty((len(levels), 0)), []
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.empty(0)
    for max_features in _FEATURES_PER_STEP:
        test_stats = _score_test(
            x._replace(columns=codes), levels, thresholds, design @ weights
        )
        test_stats[selected] = 0
        best = np.argsort(-test_stats, kind="stable")[:max_features]
        best = best[test_stats[best] > _MIN_EVIDENCE]
        if not len(best):
            break
        new_columns = np.zeros((len(levels), len(best)))
        for column_idx, code in enumerate(best):
            entry_idx = np.flatnonzero(codes == code)
            new_columns[x.rows[entry_idx], column_idx] = x.values[entry_idx]
        design = np.hstack([design, new_columns])
        selected = [*selected, *best]
        thresholds, weights = _fit_newton(
            design, levels, thresholds, np.pad(weights, (0, len(best)))
        )
    order = np.argsort(features[selected])
    return thresholds, features[selected][order], weights[order]


def _cumulative_probabilities(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return P(level < k) for each row, for k from 0 through the number of levels."""
    probabilities = 0.5 + 0.5 * np.tanh((thresholds - scores[:, None]) / 2)
    return np.pad(probabilities, ((0, 0), (1, 1)), constant_values=(0, 1))


def _cumulative_bounds(
    cumulative: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(level < observed) and P(level <= observed) for each row."""
    rows = np.arange(len(levels))
    return cumulative[rows, levels], cumulative[rows, levels + 1]


def _score_test(
    x: SparseMatrix, levels: np.ndarray, thresholds: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return each feature's score statistic: squared gradient over its variance under the null."""
    cumulative = _cumulative_probabilities(thresholds, scores)
    level_gradients = cumulative[:, 1:] + cumulative[:, :-1] - 1
    information = (np.diff(cumulative) * level_gradients**2).sum(axis=1)
    residuals = level_gradients[np.arange(len(levels)), levels]
    gradient, weighted_sum, weighted_squares = np.zeros((3, x.columns.max() + 1))
    for rows, columns, values in x.chunks():
        np.add.at(gradient, columns, residuals[rows] * values)
        np.add.at(weighted_sum, columns, information[rows] * values)
        np.add.at(weighted_squares, columns, information[rows] * values**2)
    return gradient**2 / (weighted_squares - weighted_sum**2 / information.sum() + 1)


def _fit_newton(
    design: np.ndarray, levels: np.ndarray, thresholds: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the ridge-penalized loss using Newton's method with backtracking.

    Each step is halved until the loss does not increase and the thresholds stay ordered.
    """
    n_cuts = len(thresholds)
    ridge = np.append(np.full(n_cuts, 1e-6), np.full(len(weights), _RIDGE))
    # Jacobians of each row's upper and lower logits with respect to the thresholds and its score.
    d_score = np.full((len(levels), 1), -1.0)
    upper_jac = np.hstack([levels[:, None] == np.arange(n_cuts), d_score])
    lower_jac = np.hstack([levels[:, None] == np.arange(1, n_cuts + 1), d_score])

    def compute_likelihood_terms(
        params: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low, high = _cumulative_bounds(
            _cumulative_probabilities(params[:n_cuts], design @ params[n_cuts:]), levels
        )
        return low, high, np.maximum(high - low, 1e-12)

    def compute_loss(params: np.ndarray) -> float:
        if np.any(np.diff(params[:n_cuts]) <= 0):
            return np.inf
        return ridge @ params**2 / 2 - np.log(compute_likelihood_terms(params)[2]).sum()

    params = np.append(thresholds, weights)
    for _ in range(_NEWTON_STEPS):
        low, high, likelihood = compute_likelihood_terms(params)
        d_upper = high * (1 - high) / likelihood
        d_lower = low * (1 - low) / likelihood
        row_grad = d_upper[:, None] * upper_jac - d_lower[:, None] * lower_jac
        row_hess = np.einsum("ni,nj->nij", row_grad, row_grad)
        row_hess -= np.einsum(
            "n,ni,nj->nij", d_upper * (1 - 2 * high), upper_jac, upper_jac
        )
        row_hess += np.einsum(
            "n,ni,nj->nij", d_lower * (1 - 2 * low), lower_jac, lower_jac
        )
        cross_terms = row_hess[:, :n_cuts, n_cuts].T @ design
        weighted_design = design.T * row_hess[:, n_cuts, n_cuts]
        hessian = np.block(
            [
                [row_hess[:, :n_cuts, :n_cuts].sum(0), cross_terms],
                [cross_terms.T, weighted_design @ design],
            ]
        )
        gradient = (
            np.append(row_grad[:, :n_cuts].sum(0), row_grad[:, n_cuts] @ design)
            - ridge * params
        )
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        prev_loss = compute_loss(params)
        while compute_loss(params + step) > prev_loss:
            step /= 2
        params = params + step
        if prev_loss - compute_loss(params) < 1e-4:
            break
    return params[:n_cuts], params[n_cuts:]
