"""The run modes: fit feature stages, split, remove training outliers, fit and score two models.

Every mode writes its cleaned rows once with their side, training or test:

    train -> principal axes -> outlier score -> IQR fence -> kept rows
    kept  -> least squares and a regression tree
    test  -> both predictions -> one metrics pass, 20 samples per model

The written table fixes a random split and outlives lost executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import require_fraction
from tarmac.operators.evaluation import adjusted_r2, error_sums, metrics_from_sums
from tarmac.operators.linear import linear_from
from tarmac.operators.moments import Moments, combine, correlation_rows, moments_by
from tarmac.operators.quantiles import exact_quantiles
from tarmac.operators.outliers import Fence
from tarmac.operators.selection import forward_selection
from tarmac.operators.split import SIDE, SPLIT_SEED, content_hash_unit, KEY_COLUMNS, keyed_side, random_side
from tarmac.operators.tree import fit_tree, tree_prediction
from tarmac.plans.fitting import SCORE, fit_stages, fit_training_side, outlier_stages, require_moments, scaled
from tarmac.schema import ALL, CORE, LABEL, MODEL_COLUMNS
from tarmac.session import keep, stored
from tarmac.sources.sink import write_results

METRICS_DDL = "model string, n_train bigint, n_test bigint, rmse double, r2 double, adj_r2 double"
SAMPLES_DDL = "model string, ArrDelay double, prediction double"
CORRELATIONS_DDL = "feature_a string, feature_b string, corr double"
# The feature count the reported adjusted R-squared uses, whatever the model reads.
REPORTED_FEATURE_COUNT = 7
MODELS = ("linear", "tree")
SAMPLES = 20


@dataclass
class Evaluation:
    metrics: DataFrame
    samples: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, results_dir: str) -> None:
        for name, table in {"metrics": self.metrics, "samples": self.samples, **self.extra}.items():
            write_results(table, f"{results_dir}/{name}")


def evaluate(rows: DataFrame, model_features: list[str] = CORE, fit_on: str | None = None, correlation_report: bool = False) -> Evaluation:
    """Fit both models on the training side of stored cleaned rows and score the test side."""
    spark = rows.sparkSession
    fit = fit_training_side(rows, model_features, fit_on)
    require_moments(fit.test, "the test side")
    inputs, n_train = scaled(model_features), fit.kept.n
    tree = fit_tree(fit.table.where(fit.is_kept()), inputs, LABEL)
    scored = fit.table.where(F.col(SIDE) == "test").select(
        LABEL, fit.linear.predict().alias("linear"), tree_prediction(tree, inputs).alias("tree"), F.xxhash64(LABEL, *inputs).alias("order")
    )
    sums = error_sums(scored, list(MODELS))
    metrics = []
    for model in MODELS:
        rmse, r2 = metrics_from_sums(sums["m"], sums["sst"], sums["sse"][model])
        metrics.append((model, n_train, sums["m"], rmse, r2, adjusted_r2(r2, n_train, REPORTED_FEATURE_COUNT)))
    picked = scored.orderBy("order", LABEL).limit(SAMPLES).collect()
    samples = [(model, r[LABEL], r[model]) for model in MODELS for r in picked]
    fit.table.unpersist()
    result = Evaluation(spark.createDataFrame(metrics, METRICS_DDL), spark.createDataFrame(samples, SAMPLES_DDL))
    if correlation_report:
        # Scaling changes no correlation.
        result.extra["correlations"] = spark.createDataFrame(correlation_rows(fit.kept, model_features + [LABEL], 2), CORRELATIONS_DDL)
    return result


def with_side(clean: DataFrame, t: float, seed: int = SPLIT_SEED, keyed: bool = False) -> DataFrame:
    """Cleaned rows written once with their side, test with a share of t."""
    require_fraction(t)
    return stored(clean.withColumn(SIDE, keyed_side(t, seed) if keyed else random_side(t, seed)), "sides")


def holdout(
    clean: DataFrame, t: float = 0.3, seed: int = SPLIT_SEED, keyed: bool = False, model_features: list[str] = CORE, correlation_report: bool = False
) -> Evaluation:
    """Default mode on cleaned rows: stages fitted on all rows, then a split with test fraction t.

    The correlation report covers all features that the models read.
    """
    return evaluate(with_side(clean, t, seed, keyed), model_features, correlation_report=correlation_report)


@dataclass
class Split:
    """One of several splits of the same rows: its test rows, the moments of both sides, and both models."""

    is_test: Column
    kept: Moments
    test: Moments
    predictions: dict[str, Column]


def fit_splits(rows: DataFrame, part: str, tests: list[Callable[[object], bool]], names: list[tuple[str, str]]) -> tuple[DataFrame, list[Split]]:
    """The default mode's models for several splits of stored cleaned rows, and the cached table they read.

    `part` cuts the rows into a few parts, and each of `tests` says whether a part is on
    the test side of its split; `names` are those of both sides. All splits share every
    pass but those of the trees: a training side's moments are those of its parts
    combined, and rows are told apart by which models keep them. The caller unpersists the table.
    """
    features, moments = fit_stages(rows, part)
    inputs, scores = scaled(CORE), [f"{SCORE}{i}" for i in range(len(tests))]
    table, held_out, is_test = features.transform(rows), [], []
    for test, (test_name, train_name), score in zip(tests, names, scores):
        held = [k for k in moments if test(k)]
        others = [m for k, m in moments.items() if k not in held]
        for side, name in ((held, test_name), (others, train_name)):
            if not side:
                raise ValueError(f"{name} has no rows")
        held_out.append(combine([moments[k] for k in held]))
        is_test.append(F.col(part).isin(held))
        axes, scorer = outlier_stages(combine(others))
        table = axes.project(table).withColumn(score, F.when(~is_test[-1], scorer.score()))
    table = keep(table.select(*inputs, LABEL, part, *scores))
    quartiles = exact_quantiles(table, scores, [0.25, 0.75])
    fences = [Fence(q["n"], q[0.25], q[0.75]).upper for q in (quartiles[s] for s in scores)]
    kept = [F.coalesce(F.col(s) < F.lit(fence), F.lit(False)) for s, fence in zip(scores, fences)]
    keepers = F.concat(*[k.cast("int").cast("string") for k in kept])
    by_keepers = moments_by(table.withColumn("keepers", keepers), inputs + [LABEL], "keepers")
    splits = []
    for i, (_, train_name) in enumerate(names):
        training = combine([m for k, m in by_keepers.items() if k[i] == "1"] or [next(iter(by_keepers.values())).none()])
        require_moments(training, f"{train_name} after outlier removal")
        tree = fit_tree(table.where(kept[i]), inputs, LABEL)
        splits.append(Split(is_test[i], training, held_out[i], {"linear": linear_from(training).predict(), "tree": tree_prediction(tree, inputs)}))
    return table, splits


def fraction_sweep(clean: DataFrame, fractions: list[float], seed: int = SPLIT_SEED) -> DataFrame:
    """The default mode at several test fractions; each fraction draws its own split.

    The rows are written once, with one side for each fraction. Up to five
    fractions share their passes; more would cut the rows into too many parts.
    """
    draws = {f"side{i}": random_side(t, seed + 1000 * (i + 1)) for i, t in enumerate(fractions)}
    rows = stored(clean.withColumns(draws), "sides")
    found = []
    for start in range(0, len(fractions), 5):
        together = fractions[start : start + 5]
        # One digit for each fraction: 1 where the row is on its test side.
        sides = F.concat(*[(F.col(f"side{start + i}") == "test").cast("int").cast("string") for i in range(len(together))])
        tests = [lambda key, i=i: key[i] == "1" for i in range(len(together))]
        table, splits = fit_splits(rows.select(*clean.columns, sides.alias(SIDE)), SIDE, tests, [("the test side", "the training side")] * len(together))
        errors = [F.sum(F.when(s.is_test, (F.col(LABEL) - s.predictions[m]) ** 2)) for s in splits for m in MODELS]
        sums = iter(table.agg(*[e.alias(f"sse{i}") for i, e in enumerate(errors)]).first())
        for t, split in zip(together, splits):
            n_train, n_test = split.kept.n, split.test.n
            sst = float(split.test.of([LABEL]).cov[0, 0]) * (n_test - 1)
            for model in MODELS:
                rmse, r2 = metrics_from_sums(n_test, sst, next(sums))
                found.append((float(t), model, n_train, n_test, rmse, r2, adjusted_r2(r2, n_train, REPORTED_FEATURE_COUNT)))
        table.unpersist()
    return clean.sparkSession.createDataFrame(found, "t double, " + METRICS_DDL)


def external_test(train_clean: DataFrame, test_clean: DataFrame, model_features: list[str] = CORE) -> Evaluation:
    """Separate-test mode: stages fitted on the training rows, applied unchanged to the test rows."""
    both = train_clean.withColumn(SIDE, F.lit("train")).unionByName(test_clean.withColumn(SIDE, F.lit("test")))
    return evaluate(stored(both, "sides"), model_features, fit_on="train")


def leak_free_holdout(clean: DataFrame, t: float = 0.3, seed: int = SPLIT_SEED) -> Evaluation:
    """The default mode with every stage fitted on the training side only."""
    return evaluate(with_side(clean, t, seed), fit_on="train")


def rolling_years(clean: DataFrame) -> DataFrame:
    """Train on each flight year and test on the next, in the separate-test mode."""
    rows = stored(clean, "years")
    years = sorted(r["Year"] for r in rows.select("Year").distinct().collect())
    found = []
    for y in (y for y in years if y + 1 in years):
        two = rows.where(F.col("Year").isin(y, y + 1)).withColumn(SIDE, F.when(F.col("Year") == y, "train").otherwise("test"))
        found += [(int(y), int(y) + 1, *r) for r in evaluate(two, fit_on="train").metrics.collect()]
    return clean.sparkSession.createDataFrame(found, "train_year int, test_year int, " + METRICS_DDL)


def feature_selection(clean: DataFrame, t: float = 0.3) -> DataFrame:
    """Which features the linear model needs: one row for each feature added, with errors on both sides.

    The rows are those of the content-keyed holdout. Their moments, from the two
    passes that remove outliers anyway, settle every step.
    """
    fit = fit_training_side(with_side(clean, t, keyed=True), ALL)
    fit.table.unpersist()
    steps = forward_selection(fit.kept, require_moments(fit.test, "the test side"), ALL)
    return clean.sparkSession.createDataFrame(steps, "step int, feature string, train_rmse double, test_rmse double, test_r2 double")


FOLD = "fold"


def cross_validated(clean: DataFrame, folds: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """The default mode with each of `folds` parts of the rows as the test side once; one row of metrics per fold.

    A row's fold follows from its content, so equal records share one.
    """
    spark = clean.sparkSession
    fold = F.floor(content_hash_unit(KEY_COLUMNS, seed) * folds).cast("int")
    rows = stored(clean.withColumn(FOLD, fold), "folds")
    tests = [lambda key, f=f: key == f for f in range(folds)]
    table, splits = fit_splits(rows, FOLD, tests, [(f"fold {f}", f"the training side of fold {f}") for f in range(folds)])
    predicted = {m: F.lit(None).cast("double") for m in MODELS}
    for split in splits:
        predicted = {m: F.when(split.is_test, split.predictions[m]).otherwise(p) for m, p in predicted.items()}
    scored = table.select(LABEL, FOLD, *[p.alias(m) for m, p in predicted.items()])
    sums = scored.groupBy(FOLD).agg(
        F.count(F.lit(1)).alias("n"), (F.var_pop(LABEL) * F.count(F.lit(1))).alias("sst"), *[F.sum((F.col(LABEL) - F.col(m)) ** 2).alias(m) for m in MODELS]
    )
    found = []
    for r in sorted(sums.collect(), key=lambda r: r[FOLD]):
        n_train, row = splits[r[FOLD]].kept.n, []
        for model in MODELS:
            rmse, r2 = metrics_from_sums(r["n"], r["sst"], r[model])
            row += [rmse, r2, adjusted_r2(r2, n_train, REPORTED_FEATURE_COUNT)]
        found.append((r[FOLD], n_train, r["n"], *row))
    table.unpersist()
    metrics = ", ".join(f"{model}_{metric} double" for model in MODELS for metric in ("rmse", "r2", "adj_r2"))
    return spark.createDataFrame(found, f"fold int, n_train bigint, n_test bigint, {metrics}")
