"""DuckDB SQL for the queries in :mod:`stowcast.queries.runs`."""

from stowcast.operators.findings import ACTION_MESSAGES
from stowcast.queries.quality_sql import SHIPMENT_CHECKS
from stowcast.queries.shipments_sql import WEEKLY_SERIES

_RUN_RECORD_COLUMNS = """run_id, run_type, status, started_at, finished_at, config_path, metrics_json,
    data_quality_json, report_path, error_message"""

_SUCCESSFUL_TRAINING_RUNS = (
    "SELECT * FROM forecast_runs WHERE run_type = 'train' AND status = 'success'"
)

_RUNS_WITH_ANALYSIS = """
SELECT *, coalesce((analysis ->> '$.dataset.rows')::BIGINT, 0) AS row_count,
    coalesce(json_array_length(analysis, '$.dataset.columns'), 0)::BIGINT AS column_count,
    coalesce((analysis ->> '$.quality.summary.error_checks')::BIGINT, 0) AS errors,
    coalesce((analysis ->> '$.quality.summary.warning_checks')::BIGINT, 0) AS warnings
FROM (SELECT *, try_cast(data_quality_json AS JSON) AS analysis FROM forecast_runs)
WHERE json_type(analysis) = 'OBJECT'
"""


def _entries(runs_sql: str) -> str:
    return f"""
    SELECT run_id, finished_at, position::INT AS position, entry ->> 'target' AS target,
        (entry ->> 'train_rows')::BIGINT AS train_rows,
        (entry ->> 'test_rows')::BIGINT AS test_rows,
        (entry ->> 'mae')::DOUBLE AS mae, (entry ->> 'rmse')::DOUBLE AS rmse,
        (entry ->> 'wmape')::DOUBLE AS wmape, (entry ->> 'forecast_bias')::DOUBLE AS forecast_bias,
        try_cast(entry ->> 'split_date' AS DATE) AS split_date
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
        FROM (
            SELECT *, try_cast(metrics_json AS JSON) AS metrics, CASE json_type(metrics)
                WHEN 'ARRAY' THEN metrics -> '$[*]' WHEN 'OBJECT' THEN [metrics] END AS entries
            FROM ({runs_sql})
        )
    )"""


MERGED_RUN_HISTORY = f"""
WITH newest AS (
    SELECT * FROM run_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_seq DESC) = 1
),
applied AS (
    SELECT {_RUN_RECORD_COLUMNS} FROM newest WHERE status <> 'running'
        OR run_id NOT IN (SELECT run_id FROM forecast_runs WHERE status <> 'running')
)
SELECT * FROM applied
UNION ALL SELECT {_RUN_RECORD_COLUMNS} FROM forecast_runs ANTI JOIN applied USING (run_id)
"""

LOOKED_UP_RUNS = f"SELECT {_RUN_RECORD_COLUMNS} FROM forecast_runs SEMI JOIN run_events USING (run_id)"

RECENT_RUNS = f"""
SELECT (row_number() OVER (ORDER BY started_at DESC, run_id))::INT AS position, {_RUN_RECORD_COLUMNS}
FROM forecast_runs QUALIFY position <= 50
"""

_LATEST_TRAINING = f"""
{_SUCCESSFUL_TRAINING_RUNS} AND metrics_json IS NOT NULL ORDER BY finished_at DESC NULLS LAST, run_id LIMIT 1
"""

LATEST_METRICS = f"""
SELECT run_id, finished_at, position, target, mae, rmse, wmape, forecast_bias
FROM ({_entries(_LATEST_TRAINING)})
"""

RECORDED_ACCURACY = f"""
SELECT run_id, position, target, train_rows, test_rows, mae, rmse, 100 * wmape AS wmape_percent,
    100 * forecast_bias AS forecast_bias_percent, split_date
FROM ({_entries(_SUCCESSFUL_TRAINING_RUNS)})
"""

OPEN_ISSUES = f"""
SELECT run_id, config_path, position::INT AS position, outcome ->> 'check' AS check_name,
    outcome ->> 'severity' AS severity, (outcome ->> 'count')::BIGINT AS issue_count,
    outcome ->> 'message' AS message
FROM (
    SELECT *, unnest(checks) AS outcome, generate_subscripts(checks, 1) AS position
    FROM (SELECT *, analysis -> '$.quality.checks[*]' AS checks FROM ({_RUNS_WITH_ANALYSIS}))
)
WHERE severity IN ('error', 'warning')
"""

RUN_INSIGHTS = f"""
SELECT run_id, 1 AS position, 'size' AS kind, NULL::VARCHAR AS target,
    row_count::DOUBLE AS first_number, column_count::DOUBLE AS second_number,
    format('The data has {{:,}} rows and {{:,}} columns.', row_count, column_count) AS message
FROM ({_RUNS_WITH_ANALYSIS})
UNION ALL SELECT run_id, 2, 'checks', NULL, warnings, errors,
    printf('Of the checks, %d warned and %d found errors.', warnings, errors)
FROM ({_RUNS_WITH_ANALYSIS})
UNION ALL SELECT run_id, (2 + row_number() OVER (PARTITION BY run_id ORDER BY position))::INT,
    'accuracy', coalesce(target, 'target'), wmape, forecast_bias,
    concat('Forecasts of ', coalesce(target, 'target'),
        printf(' have a WMAPE of %.2f%%', 100 * wmape),
        printf(' and a bias of %.2f%%', 100 * forecast_bias), '.')
FROM ({_entries(_RUNS_WITH_ANALYSIS)}) WHERE wmape IS NOT NULL
"""

NEXT_ACTIONS = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY urgency))::INT AS position,
    action, message
FROM (
    SELECT run_id, unnest([1, 2, 3]) AS urgency, unnest({list(ACTION_MESSAGES)}) AS action,
        unnest({list(ACTION_MESSAGES.values())}) AS message,
        unnest([errors > 0, warnings > 0,
            json_array_length(metrics) > 0 OR len(json_keys(metrics)) > 0]) AS applies
    FROM (SELECT *, try_cast(metrics_json AS JSON) AS metrics FROM ({_RUNS_WITH_ANALYSIS}))
)
WHERE applies
"""

# The report findings, excluding the message text.
FINDING_AMOUNTS = f"""
WITH weekly AS ({WEEKLY_SERIES}), checks AS ({SHIPMENT_CHECKS}), entries AS ({LATEST_METRICS})
SELECT 'dataset' AS section, unnest(['rows', 'columns', 'target_sum']) AS subject,
    unnest([count(*), 6, sum(total_qty)]) AS amount
FROM weekly
UNION ALL SELECT 'quality', 'error_checks', count(*) FROM checks WHERE severity = 'error'
UNION ALL SELECT 'quality', 'warning_checks', count(*) FROM checks WHERE severity = 'warning'
UNION ALL SELECT 'issue', check_name, issue_count FROM checks WHERE severity <> 'info'
UNION ALL SELECT metric, coalesce(target, 'target'), amount
FROM entries UNPIVOT (amount FOR metric IN (mae, rmse, wmape, forecast_bias))
UNION ALL SELECT DISTINCT 'action', 'fix_errors', NULL FROM checks WHERE severity = 'error'
UNION ALL SELECT DISTINCT 'action', 'review_warnings', NULL FROM checks WHERE severity = 'warning'
UNION ALL SELECT DISTINCT 'action', 'compare_segments', NULL FROM entries
"""
