"""Jobs over a folder of landed tables, one function per report or run mode.

Each job takes a session and the folder holding `ontime.parquet` (training
years), `ontime_eval.parquet` (the following year) and `ontime_lines.parquet`
(raw CSV lines), and returns a DataFrame. Run modes also persist their
metrics and sample predictions under the session's results folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.operators.categories import apply_dictionaries, category_dictionary, fit_dictionaries, unseen_categories
from tarmac.operators.drift import distribution_distances
from tarmac.operators.effects import category_effects
from tarmac.operators.evaluation import delay_by_route, error_by, prediction_sample as sample_pairs, regression_metrics as metrics_row
from tarmac.operators.linear import fit_linear_by, fit_quality_by, linear_from
from tarmac.operators.moments import correlation_rows
from tarmac.operators.outliers import SCORE_COLUMNS, OutlierModel, centered_scorer, fit_fence, principal_axes
from tarmac.operators.quantiles import approx_quantiles, exact_quantiles, quartile_table
from tarmac.operators.scaling import assemble
from tarmac.operators.split import SIDE, keyed_side, random_side
from tarmac.operators.tree import fit_tree, tree_nodes
from tarmac.plans import experiments
from tarmac.plans.fitting import fit_stages, outlier_stages
from tarmac.plans.forecast import MEANS, forecast_delays
from tarmac.plans.reliability import late_chances, predicted_ranges, range_coverage
from tarmac.plans.scoring import compare_refit, fit_frozen_model
from tarmac.schema import ALL, CATEGORY_COLUMNS, CORE, LABEL, MODEL_COLUMNS, NUMERIC_MODEL_COLUMNS, scaled_column
from tarmac.session import results_root, stored
from tarmac.sources import csv as landed_csv
from tarmac.sources.records import read_table, resent_files, type_records
from tarmac.sources.repair import bind_by_headers
from tarmac.sources.sink import write_results

TRAINING = "ontime"
EVALUATION = "ontime_eval"
LINES = "ontime_lines"


def _raw(spark: SparkSession, tables_dir: str, name: str = TRAINING) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _clean(spark: SparkSession, tables_dir: str, name: str = TRAINING) -> DataFrame:
    return cleaning.clean_flights(_raw(spark, tables_dir, name))


def _clean_once(spark: SparkSession, tables_dir: str, name: str = TRAINING) -> DataFrame:
    """Cleaned records written once, for fits that pass over them several times.

    Typing the text fields is the costly part of a pass; the written table
    is read back instead of parsing again, and survives a lost executor.
    """
    return stored(_clean(spark, tables_dir, name))


def _indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training records with their category indices."""
    clean = _clean_once(spark, tables_dir)
    return apply_dictionaries(clean, fit_dictionaries(clean))


def _scaled(features: list[str]) -> list[str]:
    return [scaled_column(f) for f in features]


def _fitted(spark: SparkSession, tables_dir: str):
    """Stages fitted on all cleaned training records, the records with them applied, and their moments after scaling."""
    clean = _clean_once(spark, tables_dir)
    model, moments = fit_stages(clean)
    return model, model.transform(clean), moments[None]


# Typing and cleaning


def parse_fixed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records typed by the fixed schema; every row kept, bad fields null."""
    return type_records(_raw(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records reduced to the label and the 15 raw predictors."""
    return cleaning.project_columns(type_records(_raw(spark, tables_dir)))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected records without any missing model value or NaN label."""
    return cleaning.drop_incomplete(cleaning.project_columns(type_records(_raw(spark, tables_dir))))


def drop_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected records whose Origin, Dest and UniqueCarrier are present and not 'NA'."""
    return cleaning.drop_sentinel(cleaning.project_columns(type_records(_raw(spark, tables_dir))))


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared cleaning chain over the training records."""
    return _clean(spark, tables_dir)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each cleaning stage, per input table."""
    return cleaning.cleaning_funnel(_raw(spark, tables_dir, TRAINING), TRAINING).unionByName(
        cleaning.cleaning_funnel(_raw(spark, tables_dir, EVALUATION), EVALUATION)
    )


def require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned row count; fails when the cleaned input is empty."""
    n = cleaning.require_rows(_clean(spark, tables_dir), "the cleaned input")
    return spark.createDataFrame([(n,)], "rows bigint")


def hhmm_to_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct clock value found in the three clock columns, with its minutes."""
    return cleaning.clock_minutes_table(type_records(_raw(spark, tables_dir)))


def malformed_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and numeric field, fields holding text that does not type."""
    return cleaning.malformed_field_counts(_raw(spark, tables_dir))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files whose first line is not the standard header."""
    return landed_csv.header_check(_raw(spark, tables_dir, LINES))


def csv_line_shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file, lines counted by shape."""
    return landed_csv.line_shape_counts(_raw(spark, tables_dir, LINES))


def csv_repair_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of landed CSV lines, bound by each file's own header; damaged lines are written beside."""
    records, aside = bind_by_headers(_raw(spark, tables_dir, LINES))
    write_results(aside, f"{results_root(spark)}/csv_repair_ingest/set_aside")
    return records


def resent_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, records that an earlier file had already sent."""
    return resent_files(_raw(spark, tables_dir))


def delay_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean arrival delay per scheduled departure hour and carrier; 2400 is hour 24."""
    hour = F.floor(F.col("CRSDepTime") / 60).cast("int").alias("hour")
    return _clean(spark, tables_dir).groupBy(hour, "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(LABEL).alias("mean_arr_delay")
    )


# Splits and features


def train_test_split(spark: SparkSession, tables_dir: str, t: float = 0.3) -> DataFrame:
    """Cleaned records, each with a random side; test fraction t."""
    return _clean(spark, tables_dir).withColumn(SIDE, random_side(t))


def keyed_train_test_split(spark: SparkSession, tables_dir: str, t: float = 0.3) -> DataFrame:
    """Cleaned records, each with a side fixed by its content and seed 42."""
    return _clean(spark, tables_dir).withColumn(SIDE, keyed_side(t))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered dictionaries of Origin, Dest and UniqueCarrier."""
    return category_dictionary(_clean(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned record's 15 predictors, unscaled, as one array next to its label."""
    return _indexed(spark, tables_dir).select(LABEL, assemble(ALL).alias("features"))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned record's 15 predictors z-scored by moments over all cleaned records."""
    _, featurized, _ = _fitted(spark, tables_dir)
    return featurized.select(LABEL, assemble(_scaled(ALL)).alias("scaled"))


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each of the 15 features."""
    return _fitted(spark, tables_dir)[0].scaler.moments_table(spark)


def fit_apply_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation records featurized with stages fitted on the training records only."""
    model, _, _ = _fitted(spark, tables_dir)
    applied = model.transform(_clean(spark, tables_dir, EVALUATION))
    return applied.select(LABEL, assemble(_scaled(ALL)).alias("scaled_all"), assemble(_scaled(CORE)).alias("scaled_core"))


def unseen_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation category values missing from the training dictionaries."""
    return unseen_categories(_clean(spark, tables_dir), _clean(spark, tables_dir, EVALUATION))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each cleaned column's distribution in the evaluation year is from the training years."""
    return distribution_distances(
        _clean(spark, tables_dir), _clean(spark, tables_dir, EVALUATION), NUMERIC_MODEL_COLUMNS, CATEGORY_COLUMNS
    )


# Statistics and outliers


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair among the 15 features and the label."""
    _, _, moments = _fitted(spark, tables_dir)  # scaling changes no correlation
    return spark.createDataFrame(correlation_rows(moments, ALL + [LABEL]), experiments.CORRELATIONS_DDL)


def exact_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower and upper quartiles (order statistics) of the 13 numeric columns."""
    q = exact_quantiles(_clean_once(spark, tables_dir), NUMERIC_MODEL_COLUMNS, [0.25, 0.75])
    return quartile_table(spark, q)


def approx_quartiles(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Quartiles of the 13 numeric columns within a rank error of 1%."""
    q = approx_quantiles(_clean(spark, tables_dir), NUMERIC_MODEL_COLUMNS, [0.25, 0.75], relative_error)
    return quartile_table(spark, q)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three principal axes of the scaled 15-feature vectors, with eigenvalues."""
    _, _, moments = _fitted(spark, tables_dir)
    return principal_axes(moments.of(_scaled(ALL)), 3, ALL).table(spark)


def _outlier_scored(spark: SparkSession, tables_dir: str, relative_error: float | None = None):
    """The fitted outlier model, and the cleaned records with their scores, written once.

    The fence and what is filtered by it read the written score. As an expression, the
    filter would repeat all features for each term of the score.
    """
    _, featurized, moments = _fitted(spark, tables_dir)
    axes, scorer = outlier_stages(moments)
    scored = stored(axes.project(featurized).select(*MODEL_COLUMNS, *SCORE_COLUMNS, scorer.score().alias("score")), "scores")
    return OutlierModel(axes, scorer, fit_fence(scored, "score", relative_error)), scored


def mahalanobis_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with principal-component scores and the outlier score z^T R^-1 z."""
    _, scored = _outlier_scored(spark, tables_dir)
    return scored.select(*MODEL_COLUMNS, "z1", "z2", "z3", "score")


def centered_mahalanobis_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with the textbook Mahalanobis distance of their component scores."""
    _, featurized, moments = _fitted(spark, tables_dir)
    axes = principal_axes(moments.of(_scaled(ALL)), 3, ALL)
    scorer = centered_scorer(axes.score_moments())
    return axes.project(featurized).select(*MODEL_COLUMNS, "z1", "z2", "z3", scorer.score().alias("score"))


def outlier_fence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upper IQR fence on outlier scores, and how many rows lie below it."""
    model, scored = _outlier_scored(spark, tables_dir)
    f = model.fence
    n_kept = scored.where(F.col("score") < F.lit(f.upper)).count()
    return spark.createDataFrame([(f.n, f.q1, f.q3, f.upper, n_kept)], "n bigint, q1 double, q3 double, fence double, n_kept bigint")


def outlier_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records whose outlier score lies strictly below the fence; fails if none."""
    model, scored = _outlier_scored(spark, tables_dir)
    kept = stored(scored.where(F.col("score") < F.lit(model.fence.upper)).select(*MODEL_COLUMNS, "score"))
    cleaning.require_rows(kept, "the rows below the outlier fence")
    return kept


def approx_outlier_removal(spark: SparkSession, tables_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Outlier removal with quartiles of the score within a rank error of 0.1%."""
    model, scored = _outlier_scored(spark, tables_dir, relative_error)
    fence = model.fence.upper
    kept = stored(scored.where(F.col("score") < F.lit(fence)).select(*MODEL_COLUMNS, "score", F.lit(fence).alias("fence")))
    cleaning.require_rows(kept, "the rows below the outlier fence")
    return kept


def outlier_share_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure airport: rows, rows removed as outliers, and their share."""
    model, scored = _outlier_scored(spark, tables_dir)
    removed = F.col("score") >= F.lit(model.fence.upper)
    per = scored.groupBy("Origin").agg(F.count(F.lit(1)).alias("n"), F.count_if(removed).alias("n_removed"))
    return per.withColumn("share", F.col("n_removed") / F.col("n"))


# Models


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of arrival delay on the five scaled CORE features of all cleaned records."""
    _, _, moments = _fitted(spark, tables_dir)
    return linear_from(moments.of(_scaled(CORE) + [LABEL])).table(spark, CORE)


def linear_regression_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on all 15 scaled features; constant features get 0."""
    _, _, moments = _fitted(spark, tables_dir)
    return linear_from(moments.of(_scaled(ALL) + [LABEL])).table(spark, ALL)


def tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-5 regression tree on the scaled CORE features, as its node table."""
    _, featurized, _ = _fitted(spark, tables_dir)
    model = fit_tree(featurized, _scaled(CORE), LABEL)
    return spark.createDataFrame(
        tree_nodes(model, CORE),
        "node_id int, depth int, is_leaf boolean, feature string, threshold double, prediction double",
    )


def tree_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CORE feature's share in the tree's variance reduction, next to its linear coefficient."""
    _, featurized, moments = _fitted(spark, tables_dir)
    linear = linear_from(moments.of(_scaled(CORE) + [LABEL]))
    importances = fit_tree(featurized, _scaled(CORE), LABEL).featureImportances.toArray()
    rows = [(f, float(c), float(i)) for f, c, i in zip(CORE, linear.coefficients, importances)]
    return spark.createDataFrame(rows, "feature string, coefficient double, importance double")


def per_year_linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares model per flight year on the 15 features z-scored within the year."""
    fits = fit_linear_by(_indexed(spark, tables_dir), ["Year"], ALL, LABEL, standardized=True)
    return fits.select("Year", "term", "coefficient", "n")


def per_carrier_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: least squares on the unscaled CORE features, and how well it fits."""
    fits = fit_linear_by(_clean_once(spark, tables_dir), ["UniqueCarrier"], CORE, LABEL)
    return fit_quality_by(fits, ["UniqueCarrier"])


def airport_carrier_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that each origin, destination and carrier adds to the arrival delay beyond the CORE features."""
    model, rows, moments = _fitted(spark, tables_dir)
    return category_effects(rows, model.dictionaries, moments.of(_scaled(CORE) + [LABEL]))


# Scoring the evaluation year


def _batch_predictions(spark: SparkSession, tables_dir: str):
    frozen = fit_frozen_model(_clean(spark, tables_dir))
    scored = stored(frozen.predict(_clean(spark, tables_dir, EVALUATION)).select(*MODEL_COLUMNS, "prediction"))
    return frozen, scored


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation-year records with the prediction of the model frozen from the training years."""
    return _batch_predictions(spark, tables_dir)[1]


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, R-squared and both adjusted R-squared forms of the batch predictions."""
    frozen, scored = _batch_predictions(spark, tables_dir)
    return metrics_row(scored, "prediction", frozen.n_train)


def prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty scored evaluation records, the same on every rerun."""
    _, scored = _batch_predictions(spark, tables_dir)
    return sample_pairs(scored, 20, MODEL_COLUMNS)


def prediction_error_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: test rows, mean error and RMSE of the batch predictions."""
    _, scored = _batch_predictions(spark, tables_dir)
    return error_by(scored, "UniqueCarrier")


def model_refit_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On the evaluation year, the model saved before the latest training year next to one refitted with it."""
    return compare_refit(_clean(spark, tables_dir), _clean(spark, tables_dir, EVALUATION), f"{results_root(spark)}/model_refit_comparison")


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route of the evaluation year: flights, delay quartiles and the batch predictions' RMSE."""
    return delay_by_route(_batch_predictions(spark, tables_dir)[1])


def pre_departure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation-year records with a forecast from their schedule and the delays known before their day."""
    clean, later = (cleaning.clean_flights(_raw(spark, tables_dir, name), keep=("landed_at",)) for name in (TRAINING, EVALUATION))
    columns = ["Year", "Month", "DayofMonth", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest", LABEL]
    return forecast_delays(clean, later).select(*columns, *MEANS.values(), "forecast")


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation-year records with a range around each predicted delay; the share of delays within it is written per carrier."""
    columns = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", LABEL]
    ranged = stored(predicted_ranges(_clean(spark, tables_dir), _clean(spark, tables_dir, EVALUATION)).select(*columns, "prediction", "low", "high"))
    write_results(range_coverage(ranged), f"{results_root(spark)}/prediction_intervals/coverage")
    return ranged


def late_arrival_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the chances of a late arrival can be trusted in the evaluation year; each record's chance is written."""
    chances, summary = late_chances(_clean(spark, tables_dir), _clean(spark, tables_dir, EVALUATION))
    write_results(chances, f"{results_root(spark)}/late_arrival_classifier/chances")
    return summary


# Run modes


def _finish(spark: SparkSession, name: str, result: experiments.Evaluation) -> DataFrame:
    result.write(f"{results_root(spark)}/{name}")
    return result.metrics


def holdout_experiment(spark: SparkSession, tables_dir: str, t: float = 0.3) -> DataFrame:
    """Default mode: random holdout of a share t, training outliers removed, linear and tree models."""
    return _finish(spark, "holdout_experiment", experiments.holdout(_clean(spark, tables_dir), t))


def keyed_holdout_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default mode with the content-keyed split, so reruns give the same sides."""
    return _finish(spark, "keyed_holdout_experiment", experiments.holdout(_clean(spark, tables_dir), 0.3, keyed=True))


def all_features_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-variables mode: both models read all 15 scaled features; a correlation report is written."""
    result = experiments.holdout(_clean(spark, tables_dir), 0.3, model_features=ALL, correlation_report=True)
    return _finish(spark, "all_features_experiment", result)


def external_test_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate-test mode: train on the training years, test on the evaluation year."""
    result = experiments.external_test(_clean(spark, tables_dir), _clean(spark, tables_dir, EVALUATION))
    return _finish(spark, "external_test_experiment", result)


def cross_validated_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold version of the default mode: metrics of both models with each fold as the test side."""
    metrics = experiments.cross_validated(_clean(spark, tables_dir))
    write_results(metrics, f"{results_root(spark)}/cross_validated_holdout/metrics")
    return metrics


def forward_feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features in the order in which the linear model needs them, with the errors after each."""
    return experiments.feature_selection(_clean(spark, tables_dir))


def leak_free_holdout_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout where every stage is fitted on the training side only."""
    return _finish(spark, "leak_free_holdout_experiment", experiments.leak_free_holdout(_clean(spark, tables_dir), 0.3))


def test_fraction_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default mode at test fractions 0.1 to 0.5."""
    return experiments.fraction_sweep(_clean(spark, tables_dir), [0.1, 0.2, 0.3, 0.4, 0.5])


def rolling_year_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on each flight year, test on the next, over both tables together."""
    both = _clean(spark, tables_dir).unionByName(_clean(spark, tables_dir, EVALUATION))
    return experiments.rolling_years(both)


def _clean_csv(spark: SparkSession, csv_paths: list[str] | str) -> DataFrame:
    return cleaning.clean_typed(landed_csv.csv_scan(spark, csv_paths))


def csv_holdout_experiment(spark: SparkSession, csv_paths: list[str] | str, t: float = 0.3) -> DataFrame:
    """Default mode on landed CSV files read under the fixed schema."""
    return _finish(spark, "csv_holdout_experiment", experiments.holdout(_clean_csv(spark, csv_paths), t))


def csv_all_features_report(spark: SparkSession, csv_paths: list[str] | str, t: float = 0.3) -> DataFrame:
    """All-variables mode on landed CSV files with test fraction t: metrics, samples and correlations in one row.

    Sides are fixed by the records' content, so a rerun reports the same linear model.
    """
    result = experiments.holdout(_clean_csv(spark, csv_paths), t, keyed=True, model_features=ALL, correlation_report=True)
    metrics = {r["model"]: r for r in result.metrics.collect()}
    samples = result.samples.collect()
    linear, tree = (metrics[m] for m in experiments.MODELS)
    row = (
        linear["n_train"], linear["n_test"], *linear[3:], *tree[3:],
        *[[tuple(r)[1:] for r in samples if r["model"] == m] for m in experiments.MODELS], [tuple(r) for r in result.extra["correlations"].collect()],
    )
    numbers = [f"{m}_{metric} double" for m in experiments.MODELS for metric in ("rmse", "r2", "adj_r2")]
    pairs = [f"{m}_samples array<struct<ArrDelay:double,prediction:double>>" for m in experiments.MODELS]
    schema = ", ".join(["n_train bigint, n_test bigint", *numbers, *pairs, "correlations array<struct<feature_a:string,feature_b:string,corr:double>>"])
    report = spark.createDataFrame([row], schema)
    write_results(report, f"{results_root(spark)}/csv_all_features_report")
    return report


def csv_external_test_experiment(spark: SparkSession, train_paths: list[str] | str, test_paths: list[str] | str) -> DataFrame:
    """Separate-test mode on two lists of landed CSV files; both models' metrics in one row."""
    result = experiments.external_test(_clean_csv(spark, train_paths), _clean_csv(spark, test_paths))
    metrics = _finish(spark, "csv_external_test_experiment", result)
    return metrics.groupBy("n_train", "n_test").agg(*[
        F.max(F.when(F.col("model") == model, F.col(metric))).alias(f"{model}_{metric}")
        for model in experiments.MODELS for metric in ("rmse", "r2", "adj_r2")
    ])
