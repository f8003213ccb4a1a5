"""A model frozen from the training years, and scoring other records with it.

The frozen state is small and fixed-size: three category dictionaries, 15
means and deviations, three principal axes, a 3 x 3 inverse, a fence and six
coefficients. Applying it is a projection (plus broadcast dictionary joins
when category indices are needed), so it serves batch tables and streams alike.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.categories import Dictionaries
from tarmac.operators.evaluation import error_sums, metrics_from_sums
from tarmac.operators.linear import LinearModel
from tarmac.operators.moments import Moments
from tarmac.operators.outliers import Fence, OutlierModel, OutlierScorer, PrincipalAxes
from tarmac.operators.scaling import FeatureModel, Scaler
from tarmac.operators.split import SIDE
from tarmac.plans.fitting import fit_training_side
from tarmac.schema import CORE, scaled_column
from tarmac.session import stored
from tarmac.sources.sink import latest_version, read_results, write_results


@dataclass
class FrozenModel:
    features: FeatureModel
    outliers: OutlierModel
    linear: LinearModel
    n_train: int

    def predict(self, clean: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the linear prediction; only the five CORE features are read."""
        scaled = self.features.scaler.of(CORE).transform(clean)
        return scaled.withColumn(output, self.linear.predict()).drop(*[scaled_column(f) for f in CORE])

    def flag(self, clean: DataFrame) -> DataFrame:
        """Add score and is_outlier (score at or above the fence) with the frozen stages."""
        featurized = self.features.transform(clean)
        scored = self.outliers.score(featurized)
        extra = [c for c in scored.columns if c not in clean.columns and c != "score"]
        return scored.withColumn("is_outlier", F.col("score") >= F.lit(self.outliers.fence.upper)).drop(*extra)


def fit_frozen_model(clean: DataFrame) -> FrozenModel:
    """Fit dictionaries and moments on all of `clean`, remove its outliers, fit least squares on CORE."""
    fit = fit_training_side(stored(clean.withColumn(SIDE, F.lit("train")), "sides"))
    fit.table.unpersist()
    return FrozenModel(features=fit.features, outliers=fit.outliers, linear=fit.linear, n_train=fit.kept.n)


def save_model(model: FrozenModel, path: str) -> None:
    """Write the frozen state under `path`: the dictionaries under a new name, then what refers to them.

    The second is committed as a whole, so a write stopped at any point leaves no
    model, or the one before, and can be repeated.
    """
    table = model.features.dictionaries.table
    dictionaries = f"dictionaries-{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/{dictionaries}")
    axes = vars(model.outliers.axes)
    state = {
        "sizes": model.features.dictionaries.sizes,
        "scaler": vars(model.features.scaler),
        "axes": axes | {"moments": vars(axes["moments"])},
        "scorer": vars(model.outliers.scorer),
        "fence": vars(model.outliers.fence),
        "linear": vars(model.linear),
        "n_train": model.n_train,
    }
    row = (dictionaries, json.dumps(state, default=np.ndarray.tolist))
    write_results(table.sparkSession.createDataFrame([row], "dictionaries string, state string").coalesce(1), f"{path}/state")


def load_model(spark: SparkSession, path: str) -> FrozenModel:
    """The model that `save_model` wrote under `path`."""
    row = read_results(spark, f"{path}/state").first()
    state = json.loads(row["state"])
    table = spark.read.parquet(f"{path}/{row['dictionaries']}")
    axes, scorer = state["axes"], state["scorer"]
    moments = axes["moments"]
    axes |= {
        "axes": np.array(axes["axes"]),
        "eigenvalues": np.array(axes["eigenvalues"]),
        "moments": Moments(**moments | {"mean": np.array(moments["mean"]), "cov": np.array(moments["cov"])}),
    }
    return FrozenModel(
        features=FeatureModel(Dictionaries(table, state["sizes"]), Scaler(**state["scaler"])),
        outliers=OutlierModel(
            PrincipalAxes(**axes), OutlierScorer(**scorer | {"inverse": np.array(scorer["inverse"])}), Fence(**state["fence"])
        ),
        linear=LinearModel(**state["linear"] | {"coefficients": np.array(state["linear"]["coefficients"])}),
        n_train=state["n_train"],
    )


def compare_refit(clean: DataFrame, test: DataFrame, path: str) -> DataFrame:
    """How the model of all years but the latest, saved under `path`, and one refitted on all do on `test`.

    One row for each model: rows it was fitted on, test rows, mean error, RMSE and
    R-squared. Fails where either has no training rows, or there are no test rows.
    """
    rows = stored(clean, "years")
    latest = rows.agg(F.max("Year")).first()[0]
    save_model(fit_frozen_model(rows.where(F.col("Year") < latest)), path)
    models = {"saved": load_model(clean.sparkSession, path), "refit": fit_frozen_model(rows)}
    for name, model in models.items():
        test = model.predict(test, name)
    sums = error_sums(test, list(models))
    if not sums["m"]:
        raise ValueError("the test side has no rows")
    found = [(name, model.n_train, sums["m"], sums["bias"][name], *metrics_from_sums(sums["m"], sums["sst"], sums["sse"][name])) for name, model in models.items()]
    return clean.sparkSession.createDataFrame(found, "model string, n_train bigint, n_test bigint, mean_error double, rmse double, r2 double")


def saved_model(clean: DataFrame, path: str) -> FrozenModel:
    """The model saved under `path`; where there is none yet, one is fitted on `clean` and saved.

    A stream that takes its model from here scores with the same one after every
    restart, whatever has become of the training records since.
    """
    if latest_version(clean.sparkSession, f"{path}/state") is None:
        save_model(fit_frozen_model(clean), path)
    return load_model(clean.sparkSession, path)
