"""How far a predicted delay can be trusted: ranges around it, and the chance of a late arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.logistic import chance, chance_quality, fit_logistic
from tarmac.operators.quantiles import order_statistic
from tarmac.operators.running import running_sums
from tarmac.operators.split import SIDE
from tarmac.plans.experiments import with_side
from tarmac.plans.fitting import fit_training_side, scaled
from tarmac.plans.scoring import FrozenModel
from tarmac.schema import CORE, LABEL, MODEL_COLUMNS
from tarmac.session import stored

#: Minutes from which on an arrival is late.
LATE = 15


def error_widths(errors: DataFrame, by: str, error: str) -> tuple[DataFrame, float]:
    """(by, width) such that a further error of the group is within the width nine times in ten; and the width of all.

    Of n errors in ascending order, the width is the one at rank 9 (n + 1) / 10, rounded
    up. A group with too few errors for that is left out; with fewer than nine in all,
    the job fails. Groups are ranked over several tasks, however many errors they have.
    """
    overall = order_statistic(errors, error, lambda n: -(-9 * (n + 1) // 10))
    if overall is None:
        raise ValueError("ranges need at least nine errors on the test side")
    counts = errors.groupBy(by, error).agg(F.count(F.lit(1)).alias("n"))
    upto = running_sums(counts, by, error, ["n"])
    reached = 10 * F.col("n_upto") >= 9 * (F.col("n_all") + 1)
    return upto.where(reached).groupBy(by).agg(F.min(error).alias("width")), overall


def predicted_ranges(clean: DataFrame, later: DataFrame) -> DataFrame:
    """`later` with prediction, low and high; the actual delay should lie between them nine times in ten.

    The model is that of the content-keyed holdout, and its errors on the test side
    set the width for each carrier. A carrier without enough of them gets the width of all.
    """
    rows = with_side(clean, 0.3, keyed=True)
    fit = fit_training_side(rows)
    fit.table.unpersist()
    model = FrozenModel(fit.features, fit.outliers, fit.linear, fit.kept.n)
    errors = model.predict(rows.where(F.col(SIDE) == "test")).select("UniqueCarrier", F.abs(F.col(LABEL) - F.col("prediction")).alias("error"))
    widths, overall = error_widths(stored(errors, "errors"), "UniqueCarrier", "error")
    width = F.coalesce("width", F.lit(overall))
    ranged = model.predict(later).join(stored(widths, "widths"), "UniqueCarrier", "left")
    return ranged.select(*later.columns, "prediction", (F.col("prediction") - width).alias("low"), (F.col("prediction") + width).alias("high"))


def range_coverage(ranged: DataFrame, by: str = "UniqueCarrier") -> DataFrame:
    """Per group: n, and the share of rows whose actual delay lies within the range."""
    return ranged.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(LABEL).between(F.col("low"), F.col("high")).cast("int")).alias("share"))


def late_chances(clean: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`later` with each row's chance of arriving late, and one row that says how good these chances are.

    The model learns from the scaled CORE features of `clean` without its outliers.
    """
    fit = fit_training_side(stored(clean.withColumn(SIDE, F.lit("train")), "sides"))
    late = F.col(LABEL) >= LATE
    model = fit_logistic(fit.table.where(fit.is_kept()).withColumn("late", late), scaled(CORE), "late")
    fit.table.unpersist()
    scored = fit.features.scaler.of(CORE).transform(later).select(*MODEL_COLUMNS, late.alias("late"), model.log_odds().alias("log_odds"))
    scored = stored(scored, "chances")
    quality = chance_quality(scored, "log_odds", "late")
    row = [quality[c] for c in ("n", "events", "mean_chance", "brier", "auc")]
    summary = clean.sparkSession.createDataFrame([row], "n_test bigint, n_late bigint, mean_chance double, brier double, auc double")
    return scored.select(*MODEL_COLUMNS, chance("log_odds").alias("chance")), summary
