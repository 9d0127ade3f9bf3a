"""Forecast future weeks with the saved models and write the outlook tables."""

from pyspark.sql import DataFrame

from stowcast.functions.metrics import DEFAULT_CAPACITY_CBM
from stowcast.models.forecaster import load_forecaster
from stowcast.models.outlook import (
    build_capacity_plan,
    forecast_ahead,
    recursive_forecast,
)
from stowcast.plans.inputs import read_calendar
from stowcast.schema import WEEKLY_KEY, predicted
from stowcast.settings import Paths
from stowcast.sources.tables import write_table


def write_outlook(
    weekly: DataFrame,
    paths: Paths,
    num_weeks: int = 1,
    capacity: float = DEFAULT_CAPACITY_CBM,
) -> None:
    """Overwrite the quantity forecast per series and the load forecast per warehouse.

    Both start one model horizon after the latest week. With ``num_weeks`` above 1, quantity is
    forecast recursively, which requires a quantity model with a one-week horizon.
    """
    spark = weekly.sparkSession
    calendar = read_calendar(spark, paths)
    quantity_model = load_forecaster(spark, paths.models, "total_qty")
    volume_model = load_forecaster(spark, paths.models, "total_cbm")
    if num_weeks == 1:
        forecasts = forecast_ahead(weekly, calendar, quantity_model)
    else:
        forecasts = recursive_forecast(weekly, calendar, quantity_model, num_weeks)
    write_table(
        forecasts.select(*WEEKLY_KEY, predicted("total_qty")),
        paths.table("outlook_quantity"),
    )
    write_table(
        build_capacity_plan(weekly, calendar, volume_model, capacity),
        paths.table("outlook_capacity"),
    )
