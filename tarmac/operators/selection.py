"""Which features a linear model needs, found from moments alone."""

from __future__ import annotations

import math

import numpy as np

from tarmac.operators.linear import linear_from
from tarmac.operators.moments import Moments

# A step has to lower the sum of squares by more than this share of it.
LEAST_GAIN = 1e-9
# Of a feature, a smaller share than this that others leave unexplained is rounding.
ROUNDING = 1e-11


def forward_selection(train: Moments, test: Moments, names: list[str]) -> list[tuple[int, str, float, float, float | None]]:
    """(step, feature, train_rmse, test_rmse, test_r2) for each feature added.

    Both moments are of the features and, last, the label. Each step adds the feature
    that leaves the smallest sum of squared residuals over the training rows, the
    first of equal ones, and selection ends when none lowers it any more. Constant
    features are never added. Sweeping a feature out of the correlation matrix leaves
    what it does not explain of the others, so no step looks at the rows again.
    """
    rest = np.nan_to_num(train.correlation())
    live = [i for i in range(len(names)) if train.std[i] > 0]
    left, added, steps = float(train.std[-1] > 0), [], []
    while live:
        gains = np.array([rest[i, -1] ** 2 / rest[i, i] if rest[i, i] > ROUNDING else 0.0 for i in live])
        best = live[int(np.flatnonzero(gains >= gains.max() * (1 - 1e-12))[0])]
        if gains.max() <= LEAST_GAIN * left:
            break
        live.remove(best)
        added.append(best)
        rest = rest - np.outer(rest[:, best], rest[best]) / rest[best, best]
        left = rest[-1, -1]
        columns = [train.columns[i] for i in added] + train.columns[-1:]
        model = linear_from(train.of(columns))
        errors = [_squares(m.of(columns), model.intercept, model.coefficients) for m in (train, test)]
        total = float(test.cov[-1, -1]) * (test.n - 1)
        steps.append((
            len(added), names[best], math.sqrt(errors[0] / train.n), math.sqrt(errors[1] / test.n), 1 - errors[1] / total if total else None
        ))
    return steps


def _squares(m: Moments, intercept: float, slopes: np.ndarray) -> float:
    """The sum of squared errors of a linear prediction of the last column."""
    weights = np.append(-slopes, 1.0)
    return max(0.0, float((m.n - 1) * (weights @ m.cov @ weights) + m.n * (weights @ m.mean - intercept) ** 2))
