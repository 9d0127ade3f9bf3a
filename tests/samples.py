"""Test data builders and helpers. All names, values and data quality issues are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

LINES_SCHEMA = (
    "actualshipdate string, category string, brand string, whseid string, "
    "total_qty string, total_cbm string, source_file string"
)
RAW_HEADER = "ACTUALSHIPDATE,CATEGORY,WHSEID,BRAND,Total QTY,Total CBM"
WEEKLY_HEADER = "week_start,category,whseid,brand,total_qty,total_cbm"

TEA = ("TEA", "LEAF", "W1")
SOAP = ("SOAP", "FOAM", "W2")
FIRST_MONDAY = date(2024, 1, 1)


def week(number: int) -> date:
    """Return the Monday ``number`` weeks after ``FIRST_MONDAY``."""
    return FIRST_MONDAY + timedelta(weeks=number)


def make_shipment_line(
    ship_date="2024-01-02", series=TEA, qty="10", cbm="1", source_file="a.csv"
) -> tuple:
    """Build a raw shipment line matching ``LINES_SCHEMA``. The defaults form a valid row."""
    return (ship_date, *series, qty, cbm, source_file)


def make_weekly_rows(
    quantities: Iterable[float], series=TEA, start: int = 0
) -> list[tuple]:
    """Build consecutive weekly rows with volume set to a quarter of the quantity."""
    return [
        (week(n), *series, float(qty), qty / 4)
        for n, qty in enumerate(quantities, start)
    ]


def make_seasonal_panel(series_count: int, weeks: int, start: int = 0) -> list[tuple]:
    """Build noisy rows for weeks ``[start, weeks)``, with a 50% uplift every third month."""
    rng = random.Random(7)
    rows = []
    for i in range(series_count):
        series = (f"C{i % 3}", f"B{i % 7}", f"W{i}")
        level = rng.uniform(100, 300)
        seasonal_factors = (
            1.5 if week(n).month % 3 == 0 else 1.0 for n in range(start, weeks)
        )
        quantities = (
            round(level * factor * rng.uniform(0.8, 1.2)) for factor in seasonal_factors
        )
        rows += make_weekly_rows(quantities, series, start)
    return rows


def run(
    run_id, status="success", minute=0, metrics=None, analysis=None, run_type="train"
) -> tuple:
    """Build a run history record with a one-minute duration, or no end time if still running."""
    start_time = datetime(2025, 1, 1, 0, minute, tzinfo=UTC)
    end_time = None if status == "running" else start_time + timedelta(minutes=1)
    return (
        run_id,
        run_type,
        status,
        start_time,
        end_time,
        "settings.toml",
        metrics,
        analysis,
        None,
        None,
    )


def make_run_event(sequence: int, run_id: str, status: str = "success") -> tuple:
    """Build a run change event: a run record followed by its sequence number."""
    return (*run(run_id, status), sequence)


def write_export(path: Path, rows: Sequence[tuple], header: str = RAW_HEADER) -> str:
    """Write weekly rows to a raw CSV export, one line per row, and return its path."""
    lines = [
        f"{day},{cat},{whse},{brand},{qty},{cbm}"
        for day, cat, brand, whse, qty, cbm in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


def read_json(path: str) -> dict | list:
    """Read a JSON file written by a job."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]
