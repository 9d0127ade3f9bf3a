"""Weekly shipment forecasting and warehouse planning: one command per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stowcast.functions.metrics import DEFAULT_CAPACITY_CBM
from stowcast.operators import runs
from stowcast.operators.views import build_network_view
from stowcast.plans.end_to_end import analyze_train_report
from stowcast.plans.forecast import run_forecast
from stowcast.plans.inputs import read_input
from stowcast.plans.outlook import write_outlook
from stowcast.plans.planning import export_chart_tables, run_planning
from stowcast.plans.preprocess import preprocess_exports
from stowcast.plans.rescore import rescore
from stowcast.plans.shipment_store import ShipmentStore
from stowcast.plans.tracking import RunFailedError, run_history, run_tracked
from stowcast.plans.train import stored_predictions, training_input
from stowcast.schema import MEASURES, TABLE_SCHEMAS
from stowcast.session import build_session
from stowcast.settings import STANDARD_PRESET, Settings, load_settings
from stowcast.sources import tables
from stowcast.sources.scratch import require_shared_path
from stowcast.streaming.feeds import read_parquet_stream
from stowcast.streaming.shipments import maintain_weekly_table

log = logging.getLogger("stowcast")

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Log a one-line error and return 1 if its input or settings are invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(options.master)
        require_shared_path(spark, _load_cli_settings(options).paths.output)
        options.run(spark, options)
    except (ValueError, FileNotFoundError, RunFailedError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", default=STANDARD_PRESET, help="TOML settings file"
    )
    common.add_argument("--input", help="replaces paths.input of the settings")
    common.add_argument("--output", help="replaces paths.output of the settings")
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser = ArgumentParser(prog="stowcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, summary: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    add_command(
        "preprocess",
        _run_preprocess,
        "rebuild the cleaned and weekly tables from raw lines",
    )
    add_command("analyze", _run_tracked_command, "run the quality suite")
    add_command(
        "train", _run_tracked_command, "train, evaluate, backtest and store the models"
    )
    add_command("report", _run_tracked_command, "write the findings report")
    add_command("all", _run_all, "preprocess, analyze, train and report")

    command = add_command(
        "merge", _run_merge, "merge a delivery into the cleaned and weekly tables"
    )
    command.add_argument(
        "delivery", help="raw lines: a CSV file or folder, or a Parquet table"
    )

    command = add_command(
        "rescore",
        _run_rescore,
        "merge a delivery and correct the frames and predictions",
    )
    command.add_argument(
        "delivery", help="raw lines: a CSV file or folder, or a Parquet table"
    )

    command = add_command(
        "follow", _run_follow, "merge Parquet deliveries as they arrive in a folder"
    )
    command.add_argument("folder")
    command.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    command.add_argument(
        "--batch-files", type=int, default=1000, help="most files in one merge"
    )

    command = add_command(
        "forecast", _run_forecast, "answer forecast calls with the stored models"
    )
    command.add_argument("history", help="the calls' weekly history, as CSV or Parquet")
    command.add_argument("requests", help="the weeks and series that they ask for")
    command.add_argument("--models", help="model folder, if not that of the output")

    command = add_command(
        "outlook", _run_outlook, "forecast the coming weeks with the stored models"
    )
    command.add_argument(
        "--weeks", type=int, default=1, help="weeks of quantity to forecast"
    )
    command.add_argument(
        "--capacity",
        type=float,
        default=DEFAULT_CAPACITY_CBM,
        help="cubic metres that a warehouse handles in a week",
    )

    command = add_command(
        "plan", _run_plan, "rebuild the planning tables from the stored predictions"
    )
    scope_group = command.add_mutually_exclusive_group()
    scope_group.add_argument("--views", help="Parquet table of planner views")
    scope_group.add_argument(
        "--capacity",
        type=float,
        default=DEFAULT_CAPACITY_CBM,
        help="alert threshold in cubic metres of the whole-network view that is used otherwise",
    )

    add_command("charts", _run_charts, "rebuild the tables behind the standard charts")

    command = add_command(
        "export", _run_export, "copy stored tables as CSV to OUTPUT/exports"
    )
    command.add_argument(
        "tables", nargs="+", metavar="table", help="such as weekly or forecasts"
    )

    command = add_command(
        "runs", _show_runs, "print recorded runs as JSON lines, newest first"
    )
    filter_group = command.add_mutually_exclusive_group()
    filter_group.add_argument("--limit", type=int, default=runs.DEFAULT_RECENT_RUNS)
    filter_group.add_argument("--id", help="print only this run")

    add_command(
        "metrics",
        _show_metrics,
        "print the metrics of the latest training run as JSON lines",
    )
    return parser


def _get_path_overrides(options: Namespace) -> dict[str, str]:
    overrides = {"input": options.input, "output": options.output}
    return {name: path for name, path in overrides.items() if path}


def _load_cli_settings(options: Namespace) -> Settings:
    return load_settings(options.settings).with_paths(**_get_path_overrides(options))


def _read_input_table(spark: SparkSession, options: Namespace, path: str) -> DataFrame:
    return read_input(
        spark, path, _load_cli_settings(options).validation.max_csv_columns
    )


def _get_shipment_store(spark: SparkSession, options: Namespace) -> ShipmentStore:
    return ShipmentStore(spark, _load_cli_settings(options).paths)


def _read_run_history(spark: SparkSession, options: Namespace) -> DataFrame:
    return run_history(spark, _load_cli_settings(options).paths.run_history).read()


def _run_preprocess(spark: SparkSession, options: Namespace) -> None:
    preprocess_exports(spark, _load_cli_settings(options))


def _run_tracked_command(spark: SparkSession, options: Namespace) -> None:
    history = run_history(spark, _load_cli_settings(options).paths.run_history)
    print(
        run_tracked(
            history, options.command, options.settings, **_get_path_overrides(options)
        )
    )


def _run_all(spark: SparkSession, options: Namespace) -> None:
    settings = _load_cli_settings(options)
    analyze_train_report(spark, settings)
    log.info("The report is in %s", settings.paths.findings_document)


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    changes = _get_shipment_store(spark, options).merge(
        _read_input_table(spark, options, options.delivery)
    )
    log.info("The delivery changed %d weekly rows", changes.count())


def _run_rescore(spark: SparkSession, options: Namespace) -> None:
    changes = rescore(
        _read_input_table(spark, options, options.delivery), _load_cli_settings(options)
    )
    changed_df = changes.filter(changes.change_type != "unchanged")
    log.info("The delivery added or updated %d predictions", changed_df.count())


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    store = _get_shipment_store(spark, options)
    lines = read_parquet_stream(
        spark, options.folder, "shipment_lines", options.batch_files
    )
    checkpoint_path = f"{store.paths.output}/streams/shipments"
    maintain_weekly_table(
        lines, store, checkpoint_path, options.every
    ).awaitTermination()


def _run_forecast(spark: SparkSession, options: Namespace) -> None:
    history = _read_input_table(spark, options, options.history)
    requests = _read_input_table(spark, options, options.requests)
    run_forecast(history, requests, _load_cli_settings(options), options.models)


def _load_weekly_history(spark: SparkSession, options: Namespace) -> DataFrame:
    store = _get_shipment_store(spark, options)
    return (
        store.weekly()
        if store.has_weekly()
        else training_input(spark, _load_cli_settings(options))
    )


def _run_outlook(spark: SparkSession, options: Namespace) -> None:
    paths = _load_cli_settings(options).paths
    write_outlook(
        _load_weekly_history(spark, options), paths, options.weeks, options.capacity
    )


def _run_plan(spark: SparkSession, options: Namespace) -> None:
    settings = _load_cli_settings(options)
    weekly = _load_weekly_history(spark, options)
    quantity, volume = (
        stored_predictions(spark, target, settings) for target in MEASURES
    )
    if options.views:
        views = tables.read_table(spark, options.views, TABLE_SCHEMAS["planner_views"])
    else:
        views = build_network_view(weekly, options.capacity)
    run_planning(weekly, quantity, volume, views, settings.paths)


def _run_charts(spark: SparkSession, options: Namespace) -> None:
    settings = _load_cli_settings(options)
    cleaned = tables.read_stored_table(
        spark, _get_shipment_store(spark, options).cleaned_path
    )
    export_chart_tables(
        cleaned, stored_predictions(spark, "total_qty", settings), settings.paths
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    paths = _load_cli_settings(options).paths
    for name in options.tables:
        if not name.isidentifier():
            raise ValueError(f"Not the name of a table: {name}")
        tables.export_csv(
            tables.read_stored_table(spark, paths.table(name)), paths.export(name)
        )


def _show_runs(spark: SparkSession, options: Namespace) -> None:
    runs_df = _read_run_history(spark, options)
    if options.id is None:
        _print_rows(runs.recent_runs(runs_df, options.limit))
    elif not _print_rows(runs_df.filter(runs_df.run_id == options.id)):
        raise FileNotFoundError(f"There is no run {options.id}")


def _show_metrics(spark: SparkSession, options: Namespace) -> None:
    if not _print_rows(runs.served_metrics(_read_run_history(spark, options))):
        raise FileNotFoundError("No training run has recorded metrics yet")


def _print_rows(df: DataFrame) -> int:
    """Collect a small DataFrame, print it as JSON lines and return the row count."""
    lines = df.selectExpr("to_json(struct(*))").collect()
    for (line,) in lines:
        print(line)
    return len(lines)
