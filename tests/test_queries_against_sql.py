"""Compare every built-in query expressible in SQL with its DuckDB reference on the sample tables."""

import pytest

from stowcast.queries import (
    accuracy,
    accuracy_sql,
    demand,
    demand_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    planning,
    planning_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    shipments,
    shipments_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    shipments.type_shipment_lines: shipments_sql.TYPED_LINES,
    shipments.clean_shipments: shipments_sql.CLEANED_SHIPMENTS,
    shipments.cleaning_audit: shipments_sql.CLEANING_AUDIT,
    shipments.cleaning_totals: shipments_sql.CLEANING_TOTALS,
    shipments.rejected_shipment_lines: shipments_sql.REJECTED_LINES,
    shipments.duplicate_shipments: shipments_sql.DUPLICATE_SHIPMENTS,
    shipments.validate_clean_rules: shipments_sql.CLEAN_RULE_VIOLATIONS,
    shipments.shipment_profile: shipments_sql.SHIPMENT_PROFILE,
    shipments.weekly_series: shipments_sql.WEEKLY_SERIES,
    shipments.monthly_by_ship_date: shipments_sql.MONTHLY_SHIPMENTS,
    shipments.brand_mix: shipments_sql.BRAND_MIX,
    shipments.merge_late_shipments: shipments_sql.MERGED_WEEKLY_SERIES,
    quality.analyze_shipments: quality_sql.SHIPMENT_CHECKS,
    quality.analyze_weekly_upload: quality_sql.UPLOAD_CHECKS,
    quality.check_raw_shipments: quality_sql.RAW_LINE_CHECKS,
    quality.validate_weekly_rules: quality_sql.WEEKLY_RULE_VIOLATIONS,
    quality.dataset_summary: quality_sql.UPLOAD_SUMMARY,
    quality.summarise_inputs: quality_sql.INPUT_SUMMARIES,
    quality.missing_values: quality_sql.MISSING_VALUES,
    quality.duplicated_rows: quality_sql.DUPLICATED_ROWS,
    quality.invalid_dates: quality_sql.INVALID_DATES,
    quality.negative_values: quality_sql.NEGATIVE_VALUES,
    quality.outlier_rows: quality_sql.OUTLIER_ROWS,
    quality.date_gaps: quality_sql.DATE_GAPS,
    quality.idle_warehouse_days: quality_sql.IDLE_WAREHOUSE_DAYS,
    quality.non_monday_rows: quality_sql.NON_MONDAY_ROWS,
    quality.leakage_risks: quality_sql.LEAKAGE_RISKS,
    demand.weekly_totals: demand_sql.WEEKLY_TOTALS,
    demand.warehouse_volume: demand_sql.WAREHOUSE_VOLUME,
    demand.dimension_domains: demand_sql.DIMENSION_DOMAINS,
    demand.csv_round_trip: demand_sql.WEEKLY_DEMAND,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.holiday_features: features_sql.HOLIDAY_FEATURES,
    features.builtin_holiday_features: features_sql.BUILTIN_HOLIDAY_FEATURES,
    features.lag_features: features_sql.LAG_FEATURES,
    features.rolling_means: features_sql.ROLLING_MEANS,
    features.model_frame: features_sql.MODEL_FRAME,
    features.horizon_safe_frame: features_sql.THREE_WEEK_FRAME,
    features.refresh_model_frame: features_sql.ADDED_FRAME_ROWS,
    features.series_readiness: features_sql.SERIES_READINESS,
    features.time_split: features_sql.TIME_SPLIT,
    features.encode_features: features_sql.VECTOR_LAYOUT,
    features.walk_forward_folds: features_sql.WALK_FORWARD_FOLDS,
    forecasts.validate_forecast_calls: forecasts_sql.CALL_VERDICTS,
    forecasts.request_overlap: forecasts_sql.OVERLAPPING_REQUESTS,
    forecasts.request_features: forecasts_sql.REQUEST_FEATURES,
    accuracy.regression_metrics: accuracy_sql.OVERALL_ACCURACY,
    accuracy.series_error_breakdown: accuracy_sql.SERIES_ERRORS,
    accuracy.standard_breakdowns: accuracy_sql.STANDARD_BREAKDOWNS,
    accuracy.peak_month_breakdown: accuracy_sql.PEAK_MONTH_ERRORS,
    accuracy.high_uncertainty_brands: accuracy_sql.UNCERTAIN_BRANDS,
    accuracy.brand_error_ranking: accuracy_sql.BRAND_ERROR_RANKING,
    accuracy.baseline_backtest: accuracy_sql.BASELINE_ACCURACY,
    planning.merge_predictions: planning_sql.MERGED_PREDICTIONS,
    planning.monthly_by_week_start: planning_sql.MONTHLY_HISTORY,
    planning.view_brand_mix: planning_sql.VIEW_BRAND_MIX,
    planning.history_listing: planning_sql.HISTORY_LISTING,
    planning.forecast_listing: planning_sql.FORECAST_LISTING,
    planning.weekly_plan: planning_sql.WEEKLY_PLAN,
    planning.forecast_kpis: planning_sql.FORECAST_KPIS,
    planning.peak_volume_alert: planning_sql.PEAK_VOLUME_ALERTS,
    planning.actual_vs_forecast_long: planning_sql.ACTUAL_VS_FORECAST,
    planning.warehouse_load: planning_sql.WAREHOUSE_LOAD,
    planning.warehouse_week_capacity: planning_sql.WAREHOUSE_WEEK_CAPACITY,
    planning.top_contributors: planning_sql.TOP_CONTRIBUTORS,
    planning.refresh_planning_tables: planning_sql.PLANNING_HEADLINES,
    planning.export_view_listings: planning_sql.LISTING_MANIFEST,
    planning.export_chart_tables: planning_sql.CHART_ROWS,
    runs.upsert_run_history: runs_sql.MERGED_RUN_HISTORY,
    runs.run_lookup: runs_sql.LOOKED_UP_RUNS,
    runs.recent_runs: runs_sql.RECENT_RUNS,
    runs.latest_metrics: runs_sql.LATEST_METRICS,
    runs.accuracy_table: runs_sql.RECORDED_ACCURACY,
    runs.open_issues: runs_sql.OPEN_ISSUES,
    runs.run_insights: runs_sql.RUN_INSIGHTS,
    runs.next_actions: runs_sql.NEXT_ACTIONS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), REFERENCE_SQL[query], small_data)


def test_findings_report_amounts_match_reference_sql(spark, small_data):
    amounts_df = runs.findings_report(spark, small_data).drop("message")
    assert_matches_sql(amounts_df, runs_sql.FINDING_AMOUNTS, small_data)
