"""Linear SVM solver: minimises half the squared weight norm plus the hinge loss over one working set.

Uses a primal-dual interior-point method (Ferris and Munson, 2002), which is robust to differently scaled features
such as prices and flags. Each game has one developer, so the developer weights are eliminated in closed form.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_STEPS = 200
BARRIER_SHRINK = 0.1


class Solution(NamedTuple):
    """Fitted SVM parameters. ``alpha`` holds each game's dual variable, between 0 and 1."""

    weights: np.ndarray
    team_weights: np.ndarray
    intercept: float
    alpha: np.ndarray


def minimise(
    features: np.ndarray,
    developer_idx: np.ndarray,
    y: np.ndarray,
    rel_tol: float,
    offsets: np.ndarray | float = 0.0,
    imbalance: float = 0.0,
) -> Solution:
    """Iterate until the relative duality gap is roughly within ``rel_tol``, or else return the best iterate found.

    ``developer_idx`` is each row's developer index, sorted ascending, with -1 for none. ``y`` is 1 or -1. Games held
    fixed outside the working set add ``offsets`` to the scores and ``imbalance`` to the sum of ``alpha * y``.
    """
    means = features.mean(axis=0)
    non_constant = np.ptp(features, axis=0) > 0
    x = np.ascontiguousarray(
        np.c_[(features - means)[:, non_constant], np.ones(len(y))]
    )
    developers, group_starts, developer_idx = np.unique(
        developer_idx, return_index=True, return_inverse=True
    )
    is_known = developers >= 0
    penalty_mask = np.r_[np.ones(non_constant.sum()), 0.0]
    fixed_term = imbalance * np.r_[-means[non_constant], 1.0]

    def sum_by_developer(values: np.ndarray) -> np.ndarray:
        return np.bincount(developer_idx, values) * is_known

    w = np.r_[np.zeros(non_constant.sum()), -1.0]
    v = np.zeros(len(developers))
    alpha = _init_feasible_duals(y, imbalance)
    loss = np.where(y > 0, 3.0, 0.5) + np.abs(offsets)
    surplus = np.where(y > 0, 1.0, 0.5) + np.abs(offsets)
    best, best_gap = (w, v, alpha), np.inf
    for _ in range(MAX_STEPS):
        violation = 1 - y * (x @ w + v[developer_idx] + offsets)
        w_residual = (alpha * y) @ x + fixed_term - penalty_mask * w
        v_residual = sum_by_developer(alpha * y) - v
        gap = (
            (penalty_mask @ w_residual**2 + v_residual @ v_residual) / 2
            + np.maximum(violation, 0).sum()
            - alpha @ violation
        )
        if gap < best_gap:
            best, best_gap = (w, v, alpha), gap
        if not gap > rel_tol * alpha.sum() / 2:
            break

        barrier = BARRIER_SHRINK * (alpha @ surplus + (1 - alpha) @ loss) / (2 * len(y))
        theta = 1 / (surplus / alpha + loss / (1 - alpha))
        target = violation + barrier * (1 / alpha - 1 / (1 - alpha))
        sqrt_diag = np.sqrt(1 + sum_by_developer(theta))
        coupling = (
            np.add.reduceat(x * theta[:, None], group_starts)
            * (is_known / sqrt_diag)[:, None]
        )
        reduced = (x - (coupling / (sqrt_diag + 1)[:, None])[developer_idx]) * np.sqrt(
            theta
        )[:, None]
        rhs = (
            w_residual
            + (y * theta * target) @ x
            - (v_residual + sum_by_developer(y * theta * target)) / sqrt_diag @ coupling
        )
        try:
            d_w = np.linalg.solve(reduced.T @ reduced + np.diag(penalty_mask), rhs)
        except np.linalg.LinAlgError:
            break

        residual = target - y * (x @ d_w)
        d_v = (v_residual + sum_by_developer(y * theta * residual)) / sqrt_diag**2
        d_alpha = theta * (residual - y * d_v[developer_idx])
        d_surplus = (barrier - surplus * d_alpha) / alpha - surplus
        d_loss = (barrier + loss * d_alpha) / (1 - alpha) - loss
        boundary_ratios = [
            -d_alpha / alpha,
            d_alpha / (1 - alpha),
            -d_surplus / surplus,
            -d_loss / loss,
        ]
        step_size = 0.99 / np.max(boundary_ratios, initial=0.99)
        w = w + step_size * d_w
        v = v + step_size * d_v
        alpha = alpha + step_size * d_alpha
        surplus = surplus + step_size * d_surplus
        loss = loss + step_size * d_loss

    w, v, alpha = best
    weights = -imbalance * means
    weights[non_constant] = w[:-1]
    return Solution(weights, v[is_known], w[-1] - means @ weights, alpha)


def _init_feasible_duals(y: np.ndarray, imbalance: float) -> np.ndarray:
    """Return dual variables strictly between 0 and 1 such that ``sum(alpha * y) + imbalance`` is 0."""
    n_pos, n_neg = (y > 0).sum(), (y < 0).sum()
    total = (max(0, -imbalance) + min(n_pos, n_neg - imbalance)) / 2
    return np.where(
        y > 0, total / max(n_pos, 1), (total + imbalance) / max(n_neg, 1)
    ).clip(1e-12, 1 - 1e-12)
