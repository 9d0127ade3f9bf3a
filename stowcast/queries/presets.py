"""Settings presets for the built-in queries."""

from pyspark.sql import SparkSession

from stowcast.settings import STANDARD_PRESET, Settings, load_settings
from stowcast.sources.scratch import new_scratch_path
from stowcast.sources.tables import table_path

STANDARD = load_settings(STANDARD_PRESET)


def job_settings(
    spark: SparkSession,
    data_dir: str,
    input_table: str | None = None,
    settings_file: str = STANDARD_PRESET,
) -> Settings:
    """Load settings with input paths under ``data_dir`` and a new scratch output directory."""
    return load_settings(settings_file).with_paths(
        input=table_path(data_dir, input_table) if input_table else None,
        holidays=table_path(data_dir, "holiday_calendar"),
        output=new_scratch_path(spark, "output"),
    )
