"""What each value of some categories adds to a label, next to numeric features.

Rows are first summed up by combination of categories, of which there are far
fewer. The least-squares system has one unknown for each value and is solved by
conjugate gradients: each step is one job over these sums, in which tasks multiply
by the matrix that no machine holds. The driver has a few vectors with one number
for each value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.categories import Dictionaries
from tarmac.operators.moments import Moments
from tarmac.schema import category_index_column
from tarmac.session import stored

#: The solution is found when what is left of the right side is this small next to it.
PRECISION, MOST_STEPS = 1e-12, 2_000


def _by_value(sums: DataFrame, places: list[str], columns: list[str], size: int) -> np.ndarray:
    """The sums of `columns` for each category value, one row for each."""
    each = sums.select(F.explode(F.array(*places)).alias("place"), *columns)
    found = each.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    out = np.zeros((size, len(columns)))
    out[found["place"].to_numpy(int)] = found[columns].to_numpy(float)
    return out


def _meetings(sums: DataFrame, places: list[str], effects: np.ndarray) -> np.ndarray:
    """For each value, the sum over its rows of the effects of all of the row's values."""

    def run(batches):
        total = np.zeros(len(effects))
        for batch in batches:
            at = batch[places].to_numpy(int)
            whole = effects[at].sum(1) * batch["n"].to_numpy(float)
            for k in range(len(places)):
                total += np.bincount(at[:, k], whole, len(effects))
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "total": total[place]})

    found = sums.select("n", *places).mapInPandas(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(len(effects))
    out[found["place"].to_numpy(int)] = found["total"].to_numpy(float)
    return out


def category_effects(rows: DataFrame, dictionaries: Dictionaries, moments: Moments, penalty: float = 10.0) -> DataFrame:
    """(column, value, n, effect) for every value in the dictionaries, n being its rows.

    `rows` have each category's index, and the columns of `moments`: numeric features,
    then the label. An intercept, a coefficient for each feature and the effects
    together minimise the sum of squared residuals plus `penalty` times the sum of
    squared effects. So each column's effects sum to 0, and those of rare values are
    drawn towards 0.
    """
    categories = list(dictionaries.sizes)
    start = dict(zip(categories, np.cumsum([0, *dictionaries.sizes.values()]).tolist()))
    size = sum(dictionaries.sizes.values())
    places, columns = [f"place{i}" for i in range(len(categories))], [f"x{i}" for i in range(len(moments.columns))]
    numbered = rows.select(
        *[(F.col(category_index_column(c)) + start[c]).cast("long").alias(p) for c, p in zip(categories, places)],
        *[(F.col(c) - F.lit(float(m))).alias(x) for c, m, x in zip(moments.columns, moments.mean, columns)],
    )
    sums = stored(numbered.groupBy(*places).agg(F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(x) for x in columns]), "combinations")

    # All columns are centred. The intercept and the features' coefficients are then worked out for any effects, and drop out.
    found = _by_value(sums, places, ["n", *columns], size)
    n, features, label = found[:, 0], found[:, :-1], found[:, -1]
    products = moments.cov * (moments.n - 1)
    inner = np.zeros((features.shape[1],) * 2)
    inner[0, 0], inner[1:, 1:] = moments.n, products[:-1, :-1]
    inverse = np.linalg.pinv(inner, hermitian=True)
    column = np.repeat(np.arange(len(categories)), list(dictionaries.sizes.values()))
    sizes = np.array(list(dictionaries.sizes.values()), float)

    def balanced(v: np.ndarray) -> np.ndarray:
        """`v` less its mean within each category, as the effects of each sum to 0."""
        return v - (np.bincount(column, v, len(sizes)) / np.maximum(sizes, 1))[column]

    def multiply(v: np.ndarray) -> np.ndarray:
        return balanced(_meetings(sums, places, v) + penalty * v - features @ (inverse @ (features.T @ v)))

    effects = np.zeros(size)
    left = balanced(label - features @ (inverse @ np.r_[0.0, products[:-1, -1]]))
    enough = PRECISION * np.linalg.norm(left)
    direction = eased = balanced(left / (n + penalty))
    for _ in range(MOST_STEPS):
        if np.linalg.norm(left) <= enough:
            break
        product, before = multiply(direction), left @ eased
        length = before / (direction @ product)
        effects, left = effects + length * direction, left - length * product
        eased = balanced(left / (n + penalty))
        direction = eased + (left @ eased) / before * direction
    else:
        raise ValueError(f"no effects found in {MOST_STEPS} steps")

    index = np.arange(size, dtype=float) - np.array([start[c] for c in categories])[column]
    named = zip([categories[i] for i in column], index.tolist(), effects.tolist())
    solved = rows.sparkSession.createDataFrame(list(named), "column string, cat_index double, effect double")
    return dictionaries.table.join(solved, ["column", "cat_index"]).select("column", "value", "n", "effect")
