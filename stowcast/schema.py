"""Column names and table schemas shared by all jobs.

A *series* is one (category, brand, whseid) combination, where ``whseid`` is the warehouse ID.
``total_qty`` is in units and ``total_cbm`` in cubic metres. Weeks start on Monday.
"""

SERIES_KEYS = ("category", "brand", "whseid")
MEASURES = ("total_qty", "total_cbm")
WEEK = "week_start"
SHIP_DATE = "ship_date"
SOURCE_FILE = "source_file"
HORIZON = "forecast_horizon_weeks"

WEEKLY_KEY = (WEEK, *SERIES_KEYS)
WEEKLY_COLUMNS = (*WEEKLY_KEY, *MEASURES)

# Shipment lines have no ID, so all parsed values together form the composite key.
SHIPMENT_KEY = (SHIP_DATE, *SERIES_KEYS, *MEASURES)

# Metadata columns for partitioning and incremental updates. They are not business data.
LOAD_ID = "stowcast_load"
WEEK_MONTH = "week_month"
SOURCE_LINE_COUNT = "lines_summed"
KEY_HASH = "stowcast_key_hash"
METADATA_COLUMNS = (LOAD_ID, WEEK_MONTH, SOURCE_LINE_COUNT, KEY_HASH)

# Required headers of a raw export. Names must match exactly.
RAW_HEADERS = (
    "ACTUALSHIPDATE",
    "CATEGORY",
    "WHSEID",
    "BRAND",
    "Total QTY",
    "Total CBM",
)

RUN_COLUMNS = (
    "run_id",
    "run_type",
    "status",
    "started_at",
    "finished_at",
    "config_path",
    "metrics_json",
    "data_quality_json",
    "report_path",
    "error_message",
)

_SERIES_DDL = "category string, brand string, whseid string"
_MEASURES_DDL = "total_qty double, total_cbm double"

CLEANED_SCHEMA = (
    f"ship_date timestamp_ntz, {_SERIES_DDL}, {_MEASURES_DDL}, source_file string"
)
WEEKLY_SCHEMA = f"week_start date, {_SERIES_DDL}, {_MEASURES_DDL}"
RUN_SCHEMA = (
    "run_id string, run_type string, status string, started_at timestamp, "
    "finished_at timestamp, config_path string, metrics_json string, "
    "data_quality_json string, report_path string, error_message string"
)

TABLE_SCHEMAS = {
    "shipment_lines": (
        "actualshipdate string, category string, whseid string, brand string, "
        "total_qty string, total_cbm string, week_no string, day_name string, remark string, "
        "source_file string, received_at timestamp"
    ),
    "weekly_demand": WEEKLY_SCHEMA,
    "weekly_uploads": f"week_start string, {_SERIES_DDL}, {_MEASURES_DDL}",
    "call_history": f"call_id bigint, week_start string, {_SERIES_DDL}, {_MEASURES_DDL}",
    "call_requests": f"call_id bigint, week_start string, {_SERIES_DDL}",
    "qty_predictions": f"week_start date, {_SERIES_DDL}, total_qty double, predicted_total_qty double",
    "cbm_predictions": f"week_start date, {_SERIES_DDL}, total_cbm double, predicted_total_cbm double",
    "planner_views": (
        "view_id bigint, view_name string, categories array<string>, brands array<string>, "
        "warehouses array<string>, week_from date, week_to date, cbm_capacity double"
    ),
    "holiday_calendar": "holiday_name string, holiday_date date, pre_window_days int",
    "forecast_runs": RUN_SCHEMA,
    "run_events": f"{RUN_SCHEMA}, event_seq int",
}


def predicted(target: str) -> str:
    """Return the name of the prediction column for ``target``."""
    return f"predicted_{target}"
