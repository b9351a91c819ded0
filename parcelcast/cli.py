"""Load marketplace exports, train and apply delay models, and report on deliveries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelcast.ml.backtest import backtest_csv
from parcelcast.ml.model import ModelStore
from parcelcast.ml.scoring import Scorer, score_csv
from parcelcast.plans.gold import (
    build_gold,
    exported_orders,
    merge_orders,
    silver_tables,
)
from parcelcast.plans.medallion import (
    STAGES,
    layer_counts,
    run_medallion,
    stored_tables,
)
from parcelcast.plans.modelling import QUICK_BUDGET, Budget, build_gold_with_model
from parcelcast.plans.retraining import load_and_retrain, retraining_table
from parcelcast.queries import features, layers, models, preparation, quality, reports
from parcelcast.reports.risk import rank_high_risk
from parcelcast.reports.runs import (
    choose_runs,
    load_runs,
    metrics_by_run,
    newest_runs,
    read_metric_files,
)
from parcelcast.session import build_session
from parcelcast.sources.database import DatabaseLayer
from parcelcast.sources.exports import read_csv
from parcelcast.sources.lake import Lake
from parcelcast.sources.outputs import RunOutput
from parcelcast.sources.schemas import FORECASTS_SCHEMA, ORDERS_SCHEMA
from parcelcast.streaming.current_risk import CurrentRisk
from parcelcast.streaming.daily_sla import DailySla
from parcelcast.streaming.error_monitor import ErrorMonitor
from parcelcast.streaming.orders import stream_into_bronze, stream_predictions
from parcelcast.streaming.runtime import read_csv_stream
from parcelcast.streaming.seller_delay import SellerDelay
from parcelcast.warehouse.master import DELAY_RANGE, select_holdout_orders

BUDGETS = {"quick": QUICK_BUDGET, "full": Budget()}
MAX_DISPLAY_ROWS = 50

_PATH_ARG_HELP = {
    "exports": "folder of CSV exports",
    "orders": "CSV export of orders: a file, or a folder of files",
    "lake": "folder of the source, bronze, silver and gold layers",
    "output": "folder for models, metrics and reports",
    "data": "folder of Parquet exports",
    "inbox": "folder into which CSV exports of orders are dropped",
    "forecasts": "folder into which CSV exports of the forecast log are dropped",
    "state": "folder in which the stream keeps its progress, and its table if it has one",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the `queries` modules, by name."""
    return {
        name: function
        for module in (layers, quality, features, preparation, models, reports)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_lake(spark: SparkSession, options: Namespace) -> Lake:
    lake = Lake.at(spark, options.lake)
    return (
        replace(lake, gold=DatabaseLayer(spark, options.gold_database))
        if options.gold_database
        else lake
    )


def _load_scorer(spark: SparkSession, options: Namespace) -> Scorer:
    model = ModelStore.beside(RunOutput(spark, options.output)).load(options.version)
    return Scorer.of(model, silver_tables(_build_lake(spark, options).silver))


def _build_budget(options: Namespace) -> Budget:
    def given(*names: str) -> dict[str, object]:
        return {
            name: getattr(options, name)
            for name in names
            if getattr(options, name) is not None
        }

    budget = BUDGETS[options.train]
    selection = replace(budget.selection, **given("most", "min_correlation"))
    return replace(budget, selection=selection, **given("trials", "folds"))


def load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports through all layers, and show the size of every table."""
    lake = _build_lake(spark, options)
    gold_stage = build_gold

    def open_holdout() -> DataFrame:
        return select_holdout_orders(
            read_csv(spark, options.recent, ORDERS_SCHEMA),
            exported_orders(lake),
            options.delay_range,
        )

    if options.train:
        holdout = open_holdout if options.recent else None
        gold_stage = partial(
            build_gold_with_model, budget=_build_budget(options), open_holdout=holdout
        )
    gold_stage = partial(gold_stage, delay_range=options.delay_range)
    run_medallion(
        options.exports,
        lake,
        RunOutput(spark, options.output),
        options.skip,
        dict(options.file),
        gold_stage,
    )
    _show(layer_counts(lake))


def retrain(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports through all layers, and train and save the untuned model on all stored orders."""
    run = load_and_retrain(
        options.exports,
        _build_lake(spark, options),
        RunOutput(spark, options.output),
        dict(options.file),
    )
    _show(retraining_table(spark, [run]).drop("run"))


def sql(spark: SparkSession, options: Namespace) -> None:
    """Query the lake in Spark SQL. Tables are named by layer, as in silver_orders and gold_master_table."""
    for (layer, table), rows in stored_tables(_build_lake(spark, options)).items():
        rows.createOrReplaceTempView(f"{layer}_{table}")
    _show(spark.sql(options.statement))


def merge(spark: SparkSession, options: Namespace) -> None:
    """Add the new orders of an export to the master table without rebuilding it."""
    lake = _build_lake(spark, options)
    export = read_csv(spark, options.orders, ORDERS_SCHEMA)
    inserted = merge_orders(
        lake, export, silver_tables(lake.silver), options.delay_range
    )
    print(f"{inserted} orders were added to the master table")


def score(spark: SparkSession, options: Namespace) -> None:
    """Forecast the delay of new orders with a saved model, and show those most at risk."""
    scored = score_csv(
        _load_scorer(spark, options), options.orders, RunOutput(spark, options.output)
    )
    _show(rank_high_risk(scored).orderBy("risk_rank"))


def backtest(spark: SparkSession, options: Namespace) -> None:
    """Measure a saved model on delivered orders that it has never seen."""
    scorer = _load_scorer(spark, options)
    output = RunOutput(spark, options.output)
    _show(
        backtest_csv(
            scorer,
            options.orders,
            exported_orders(_build_lake(spark, options)),
            output,
            options.delay_range,
        )
    )


def runs(spark: SparkSession, options: Namespace) -> None:
    """Show the test metrics of past training runs, and each model's newest run."""
    history = load_runs(
        read_metric_files(spark, options.output), RunOutput(spark, options.output)
    )
    chosen = choose_runs(history, options.model, options.since, options.until)
    _show(metrics_by_run(chosen).orderBy("run_time", ascending=False))
    _show(newest_runs(chosen))


def stream_bronze(spark: SparkSession, options: Namespace) -> None:
    """Clean arriving orders and store each in bronze once."""
    orders = read_csv_stream(spark, options.inbox, ORDERS_SCHEMA)
    stream_into_bronze(
        orders, _build_lake(spark, options).bronze, options.state, options.every
    ).awaitTermination()


def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Forecast the delay of arriving orders with a saved model, and store the predictions in gold."""
    orders = read_csv_stream(spark, options.inbox, ORDERS_SCHEMA)
    gold = _build_lake(spark, options).gold
    stream_predictions(
        orders, _load_scorer(spark, options), gold, options.state, options.every
    ).awaitTermination()


def stream_sla(spark: SparkSession, options: Namespace) -> None:
    """Keep daily SLA counts per customer state."""
    daily = DailySla(spark, options.state)
    customers = _build_lake(spark, options).silver.read("customers")
    daily.start(
        read_csv_stream(spark, options.inbox, ORDERS_SCHEMA), customers, options.every
    ).awaitTermination()
    _show(daily.read().orderBy("delivery_date", ascending=False))


def stream_sellers(spark: SparkSession, options: Namespace) -> None:
    """Keep the rolling delay of every seller."""
    sellers = SellerDelay(spark, options.state)
    items = _build_lake(spark, options).silver.read("order_items")
    sellers.start(
        read_csv_stream(spark, options.inbox, ORDERS_SCHEMA), items, options.every
    ).awaitTermination()
    _show(sellers.read().orderBy("order_count", ascending=False))


def stream_risk(spark: SparkSession, options: Namespace) -> None:
    """Keep the current delay category and risk level of every order."""
    risk = CurrentRisk(spark, options.state)
    risk.start(
        read_csv_stream(spark, options.forecasts, FORECASTS_SCHEMA), options.every
    ).awaitTermination()
    _show(risk.read().groupBy("risk_level").count())


def stream_errors(spark: SparkSession, options: Namespace) -> None:
    """Keep the monthly error of every model in service."""
    monitor = ErrorMonitor(spark, options.state)
    forecasts = read_csv_stream(spark, options.forecasts, FORECASTS_SCHEMA)
    monitor.start(
        forecasts, read_csv_stream(spark, options.inbox, ORDERS_SCHEMA), options.every
    ).awaitTermination()
    _show(monitor.read().orderBy("delivery_month", ascending=False))


def job(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made jobs over a folder of Parquet exports."""
    run = discover_jobs()[options.name]
    if "work_dir" in inspect.signature(run).parameters:
        run = partial(run, work_dir=options.work_dir)
    result = run(spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="parcelcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str) -> ArgumentParser:
        arguments = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        arguments.set_defaults(run=run)
        for path in paths:
            arguments.add_argument(
                f"--{path}", required=True, help=_PATH_ARG_HELP[path]
            )
        if "lake" in paths:
            arguments.add_argument(
                "--gold-database",
                metavar="JDBC_URL",
                help="an SQL database that holds gold",
            )
        if "exports" in paths:
            other_name = "an export not named TABLE.csv"
            arguments.add_argument(
                "--file",
                action="append",
                default=[],
                nargs=2,
                metavar=("TABLE", "NAME"),
                help=other_name,
            )
        if "state" in paths:
            arguments.add_argument(
                "--every", help="keep running at this interval, such as '5 minutes'"
            )
        if run in (load, merge, backtest):
            arguments.add_argument(
                "--delay-range",
                type=int,
                nargs=2,
                default=DELAY_RANGE,
                metavar="DAYS",
                help="outliers lie beyond this",
            )
        return arguments

    loading = command(load, "exports", "lake", "output")
    loading.add_argument(
        "--skip",
        action="append",
        default=[],
        choices=STAGES,
        help="a stage to leave out",
    )
    loading.add_argument(
        "--train",
        choices=BUDGETS,
        help="also compare, tune and train models, within this budget",
    )
    loading.add_argument(
        "--trials",
        type=int,
        help="tuning trials instead of the budget's; 0 for an untuned model",
    )
    loading.add_argument(
        "--folds", type=int, help="cross-validation folds instead of the budget's"
    )
    loading.add_argument(
        "--features", type=int, dest="most", help="how many features to select at most"
    )
    loading.add_argument(
        "--min-correlation",
        type=float,
        help="correlation that makes a feature a candidate",
    )
    loading.add_argument(
        "--recent",
        help="CSV export of later orders on which to backtest the trained model",
    )

    command(retrain, "exports", "lake", "output")
    command(sql, "lake").add_argument("statement")
    command(merge, "orders", "lake")
    for run, *paths in (
        (score, "orders"),
        (backtest, "orders"),
        (stream_scores, "inbox", "state"),
    ):
        command(run, *paths, "lake", "output").add_argument(
            "--version", help="a saved model other than the newest"
        )
    for run in (stream_bronze, stream_sla, stream_sellers):
        command(run, "inbox", "state", "lake")
    command(stream_risk, "forecasts", "state")
    command(stream_errors, "forecasts", "inbox", "state")

    history = command(runs, "output")
    history.add_argument(
        "--model", action="append", help="a model to show; by default, all"
    )
    for end in ("since", "until"):
        history.add_argument(f"--{end}", type=date.fromisoformat, metavar="YYYY-MM-DD")

    ready_made = command(job, "data")
    ready_made.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see the jobs command"
    )
    ready_made.add_argument(
        "--work-dir",
        help="folder in which to keep the tables and reports that the job writes",
    )
    ready_made.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(run=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.run is None:
        for name, function in discover_jobs().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
