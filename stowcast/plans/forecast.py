"""Run batch inference on forecast calls using saved models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowcast.models.forecaster import Forecaster, load_forecaster
from stowcast.operators.calls import (
    CALL_KEY,
    build_call_timelines,
    validate_calls,
    select_call_requests,
)
from stowcast.operators.features import add_date_features, level_column
from stowcast.parallel import run_concurrently
from stowcast.plans.inputs import read_calendar
from stowcast.schema import HORIZON, predicted
from stowcast.settings import Settings
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import write_and_reload

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastResult:
    """One forecast per request in the accepted calls, and one ``verdict`` per rejected call."""

    forecasts: DataFrame
    rejected: DataFrame


def run_forecast(
    history: DataFrame,
    requests: DataFrame,
    settings: Settings,
    models_dir: str | None = None,
) -> ForecastResult:
    """Load the saved models, score the calls, and write the forecasts and rejected calls.

    If neither table has a ``call_id`` column, all rows are treated as a single call.
    """
    if "call_id" not in (*history.columns, *requests.columns):
        history, requests = (
            df.withColumn("call_id", F.lit(1)) for df in (history, requests)
        )
    spark = history.sparkSession
    paths = settings.paths
    load_model = partial(load_forecaster, spark, models_dir or paths.models)
    forecasters = run_concurrently(
        spark, [partial(load_model, target) for target in settings.model.targets]
    )
    result = score_calls(history, requests, read_calendar(spark, paths), forecasters)

    rejected = write_and_reload(result.rejected, paths.table("rejected_calls"))
    for verdict, count in sorted(rejected.groupBy("verdict").count().collect()):
        log.warning("Rejected %d calls as %s", count, verdict)
    return ForecastResult(
        write_and_reload(result.forecasts, paths.table("forecasts")), rejected
    )


def score_calls(
    history: DataFrame,
    requests: DataFrame,
    calendar: DataFrame,
    forecasters: Sequence[Forecaster],
    placeholder: float | None = 0.0,
) -> ForecastResult:
    """Validate each call and score the accepted ones using their own history.

    Each model uses the feature settings it was trained with, regardless of the current settings.
    Each forecast includes the series' recent level (its longest rolling mean) as a sanity check.
    """
    horizons = {forecaster.features.horizon for forecaster in forecasters}
    if len(horizons) != 1:
        raise ValueError("The models must all forecast the same number of weeks ahead")
    feature_settings = {
        forecaster.target: forecaster.features for forecaster in forecasters
    }
    timelines = materialize(
        build_call_timelines(history, requests, feature_settings, placeholder)
    )
    validation_results = validate_calls(timelines)
    is_accepted = F.col("verdict") == "accepted"

    df = add_date_features(
        select_call_requests(timelines, validation_results.filter(is_accepted)),
        calendar,
    )
    for forecaster in forecasters:
        df = forecaster.predict(df)
    recent_levels = [
        F.col(level_column(target, settings)).alias(
            f"recent_{target.removeprefix('total_')}"
        )
        for target, settings in feature_settings.items()
    ]
    forecasts = df.select(
        *CALL_KEY,
        F.lit(horizons.pop()).alias(HORIZON),
        *recent_levels,
        *map(predicted, feature_settings),
    )
    return ForecastResult(forecasts, validation_results.filter(~is_accepted))
