"""Queries that train models and serve forecast calls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.functions.dates import is_week_before
from stowcast.functions.history import history_feature_names
from stowcast.functions.metrics import METRIC_NAMES
from stowcast.models import evaluation, outlook
from stowcast.models.forecaster import Forecaster, fit_forecaster, load_forecaster
from stowcast.operators import calls
from stowcast.operators.accuracy import stack_predictions
from stowcast.operators.features import naive_baseline_column, unpivot_targets
from stowcast.operators.rules import validate_weekly
from stowcast.operators.splits import split_by_time
from stowcast.parallel import run_concurrently
from stowcast.plans import end_to_end
from stowcast.plans.forecast import run_forecast
from stowcast.plans.planning import refresh_planning_tables
from stowcast.plans.rescore import rescore
from stowcast.plans.shipment_store import ShipmentStore
from stowcast.plans.train import (
    store_backtest,
    store_frame,
    store_holdout,
    stored_predictions,
    train,
)
from stowcast.queries.demand import weekly_demand
from stowcast.queries.features import (
    holiday_calendar,
    model_frame,
    build_model_frames,
    build_training_rows,
)
from stowcast.queries.presets import STANDARD, job_settings
from stowcast.queries.shipments import split_base_and_increment
from stowcast.schema import HORIZON, MEASURES, SERIES_KEYS, WEEK, WEEKLY_KEY, predicted
from stowcast.settings import FULL_SIZE_PRESET
from stowcast.sources.scratch import (
    materialize,
    materialize_by_column,
    new_scratch_path,
)
from stowcast.sources.tables import load_table


def _load_calls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "call_history"), load_table(
        spark, data_dir, "call_requests"
    )


def _build_call_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    features_by_target = dict.fromkeys(MEASURES, STANDARD.features)
    return calls.build_call_timelines(*_load_calls(spark, data_dir), features_by_target)


def _fit_standard_forecaster(frame: DataFrame, target: str) -> Forecaster:
    """Fit a one-week-ahead model on the rows before the standard split date."""
    train_rows = materialize_by_column(
        frame.filter(is_week_before(STANDARD.validation.split_date))
    )
    return fit_forecaster(train_rows, target, STANDARD)


def validate_forecast_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast call's verdict: accepted, or the first validation rule it fails."""
    return calls.validate_calls(_build_call_timelines(spark, data_dir))


def request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested weeks that already exist in the same call's history."""
    return calls.find_overlapping_requests(*_load_calls(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history features and completeness flags for the requests of well-formed calls."""
    timelines = materialize(_build_call_timelines(spark, data_dir))
    well_formed_calls = calls.validate_calls(timelines).filter(
        F.col("verdict").isin("accepted", "uncovered")
    )
    request_rows = unpivot_targets(
        calls.select_call_requests(timelines, well_formed_calls),
        MEASURES,
        STANDARD.features,
    )
    feature_names = history_feature_names(STANDARD.features)
    return request_rows.select(
        *calls.CALL_KEY, "target", *feature_names, "covered", "uses_placeholder"
    )


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save both models, then score the accepted calls with the saved models."""
    settings = job_settings(spark, data_dir)
    frames = build_model_frames(spark, data_dir)

    def fit_and_save(target: str) -> None:
        _fit_standard_forecaster(frames[target], target).save(
            spark, settings.paths.models
        )

    run_concurrently(
        spark, [partial(fit_and_save, target) for target in settings.model.targets]
    )
    return run_forecast(*_load_calls(spark, data_dir), settings).forecasts


def holdout_predictions(
    spark: SparkSession, data_dir: str, target: str = "total_qty"
) -> DataFrame:
    """Return the one-week-ahead prediction of ``target`` for every holdout row."""
    return _predict_holdout(model_frame(spark, data_dir, target), target)


def _predict_holdout(frame: DataFrame, target: str) -> DataFrame:
    return evaluation.evaluate_holdout(
        materialize_by_column(frame), target, STANDARD
    ).predictions


def plan_from_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planning job on both models' holdout predictions instead of the published ones."""
    frames = build_model_frames(spark, data_dir)

    def fit_and_predict(target: str) -> DataFrame:
        return materialize(_predict_holdout(frames[target], target))

    predictions = run_concurrently(
        spark, [partial(fit_and_predict, target) for target in MEASURES]
    )
    weekly = weekly_demand(spark, data_dir)
    views = load_table(spark, data_dir, "planner_views")
    return refresh_planning_tables(
        weekly, *predictions, views, job_settings(spark, data_dir).paths
    )


def holdout_four_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error of a four-week-ahead quantity model in peak and off-peak weeks."""
    settings = STANDARD.with_horizon(4)
    frame = materialize_by_column(
        model_frame(spark, data_dir, horizon=settings.features.horizon)
    )
    predictions = evaluation.evaluate_holdout(frame, "total_qty", settings).predictions
    return evaluation.accuracy_by_season(predictions, "total_qty", settings.features)


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the quantity model's backtest, with one refit and one row per cutoff."""
    frame = materialize_by_column(model_frame(spark, data_dir))
    return store_backtest(frame, "total_qty", job_settings(spark, data_dir))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume model's holdout predictions before and after a save/load round trip."""
    target = "total_cbm"
    model_dir = new_scratch_path(spark, "models")
    frame = materialize_by_column(model_frame(spark, data_dir, target))
    train_rows, holdout_rows = split_by_time(frame, STANDARD.validation.split_date)
    fitted = fit_forecaster(train_rows, target, STANDARD)
    fitted.save(spark, model_dir)
    loaded = load_forecaster(spark, model_dir, target)
    forecasters_by_column = {"predicted_before": fitted, "predicted_after": loaded}
    for column, forecaster in forecasters_by_column.items():
        holdout_rows = forecaster.predict(holdout_rows).withColumnRenamed(
            predicted(target), column
        )
    return holdout_rows.select(
        *WEEKLY_KEY, target, f"{target}_lag_1", *forecasters_by_column
    )


def model_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories, brands and warehouses the saved quantity model can distinguish."""
    target = "total_qty"
    model_dir = new_scratch_path(spark, "models")
    frame = materialize_by_column(model_frame(spark, data_dir, target))
    split_date = STANDARD.validation.split_date
    train_rows, _ = split_by_time(frame, split_date)
    fit_forecaster(train_rows, target, STANDARD).save(spark, model_dir)
    return evaluation.key_coverage(
        frame, load_forecaster(spark, model_dir, target), split_date
    )


def rescore_late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the base load, then merge the late-arriving increment and rescore predictions."""
    settings = job_settings(spark, data_dir)
    base, increment = split_base_and_increment(spark, data_dir)
    store = ShipmentStore(spark, settings.paths)
    store.merge(base)
    weekly = validate_weekly(store.weekly())

    def train_on_base(target: str) -> None:
        store_holdout(store_frame(weekly, target, settings), target, settings)

    run_concurrently(
        spark, [partial(train_on_base, target) for target in settings.model.targets]
    )
    return rescore(increment, settings).select(
        *("target", *WEEKLY_KEY, "actual", "lag_1", "rolling_mean_12"),
        *("change_type", "predicted_before", "predicted"),
    )


def next_week_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's volume per warehouse and compare it with the standard capacity."""
    forecaster = _fit_standard_forecaster(
        build_training_rows(spark, data_dir, "total_cbm"), "total_cbm"
    )
    weekly = weekly_demand(spark, data_dir)
    calendar = holiday_calendar(spark, data_dir)
    return outlook.build_capacity_plan(weekly, calendar, forecaster)


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """Forecast weekly quantity per active series, feeding earlier predictions into each step."""
    target = "total_qty"
    forecaster = _fit_standard_forecaster(
        build_training_rows(spark, data_dir, target), target
    )
    weekly = weekly_demand(spark, data_dir)
    calendar = holiday_calendar(spark, data_dir)
    feature_columns = [
        F.col(f"{target}_{name}").alias(name) for name in ("lag_1", "rolling_mean_4")
    ]
    forecasts = outlook.recursive_forecast(weekly, calendar, forecaster, steps)
    return forecasts.select(
        *SERIES_KEYS, "step", WEEK, *feature_columns, predicted(target)
    )


def train_from_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on raw shipments and return the stored metrics per target."""
    settings = job_settings(spark, data_dir, "shipment_lines")
    train(spark, settings)
    return end_to_end.stored_results(spark, settings.paths).select(
        "target",
        "train_rows",
        "test_rows",
        "split_date",
        HORIZON,
        "naive_wmape",
        *METRIC_NAMES,
    )


def train_from_stored_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full-size training job on weekly demand and return the stored holdout predictions."""
    settings = job_settings(spark, data_dir, "weekly_demand", FULL_SIZE_PRESET)
    train(spark, settings)
    predictions = {
        target: stored_predictions(spark, target, settings).withColumnRenamed(
            naive_baseline_column(target, settings.features), "lag_1"
        )
        for target in settings.model.targets
    }
    return stack_predictions(predictions).select(
        "target", *WEEKLY_KEY, "actual", "lag_1", "predicted"
    )


def analyze_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analysis, training and reporting on raw shipments and return key metrics per target."""
    settings = job_settings(spark, data_dir, "shipment_lines")
    end_to_end.analyze_train_report(spark, settings)
    return end_to_end.stored_results(spark, settings.paths).select(
        "target",
        *(
            "weekly_rows",
            "first_week",
            "last_week",
            "target_sum",
            "error_checks",
            "warning_checks",
        ),
        *("train_rows", "test_rows", "naive_wmape", "wmape", "forecast_bias"),
    )
