"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.dashboard import PANELS, Dashboard, ForecastPanel
from orderloom.functions.text import normalize_code
from orderloom.models.demand import FORECAST_DAYS, DemandModel
from orderloom.operators.churn_features import CHURN_WINDOW_DAYS
from orderloom.operators.demand_features import deduplicate_requests
from orderloom.operators.faults import to_shuffled_log, corrupt_orders
from orderloom.operators.positions import add_delivery_position
from orderloom.plans import gold, training
from orderloom.plans.build import build_if_missing
from orderloom.plans.compaction import compact_warehouse
from orderloom.plans.refresh import (
    extend,
    reconcile_layers,
    build_refresh_report,
    refresh_warehouse,
)
from orderloom.plans.uploads import load_uploads
from orderloom.runtime import create_literal_df
from orderloom.session import cluster_session, local_session
from orderloom.sources.csv_log import stream_csv_log, write_csv_log
from orderloom.sources.schema import DEMAND
from orderloom.sources.tables import stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.sql.catalog import list_tables
from orderloom.sql.console import SqlConsole
from orderloom.sql.statements import TOP_STORES
from orderloom.streaming.forecasts import answer_requests
from orderloom.streaming.monitoring import monitor_deliveries
from orderloom.streaming.sales import ingest_sales

Arguments = argparse.Namespace


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the warehouse from a CSV log."""
    return refresh_warehouse(
        spark,
        args.csv,
        args.warehouse,
        args.window_days,
        delimiter=args.delimiter,
        multi_line=not args.single_line,
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save the demand and churn models, and score every store."""
    return training.train_and_score(spark, args.warehouse, args.models)


def build(spark: SparkSession, args: Arguments) -> None:
    """Refresh the warehouse and train the models, skipping completed steps."""
    steps = build_if_missing(
        spark, args.csv, args.warehouse, args.models, args.window_days
    )
    print(f"Ran: {', '.join(steps)}" if steps else "Nothing to do.")


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge late-arriving records into silver and gold."""
    warehouse = Warehouse(spark, args.warehouse)
    extend(warehouse, add_delivery_position(spark.read.parquet(args.input)))
    return build_refresh_report(warehouse)


def upload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a table of uploaded files into silver and gold."""
    warehouse = Warehouse(spark, args.warehouse)
    file_report_df = load_uploads(warehouse, spark.read.parquet(args.input))
    gold.update_gold(warehouse)
    return file_report_df


def stream(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files from a directory, keeping the warehouse up to date for training."""
    churn_updates = [gold.update_churn_scoring, gold.update_churn_training]
    updates = [gold.update_daily_kpis, gold.update_demand, *churn_updates]
    sales_stream = stream_csv_log(spark, args.csv)
    warehouse = Warehouse(spark, args.warehouse)
    ingest_sales(
        sales_stream, warehouse, args.checkpoint, updates, args.interval
    ).awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files produced by incremental loads."""
    compact_warehouse(spark, args.warehouse)


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream deliveries from a directory, counting records by arrival date and outcome."""
    delivery_stream = stream_table(spark, args.input, "late_sales")
    warehouse = Warehouse(spark, args.warehouse)
    monitor_deliveries(
        delivery_stream, warehouse, args.checkpoint, args.interval
    ).awaitTermination()


def rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rescore every store with the saved churn model."""
    warehouse = Warehouse(spark, args.warehouse)
    training.rescore_stores(warehouse, args.models)
    return Dashboard(warehouse).risk_bands()


def predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict units for one store, SKU and date."""
    schema = "request_id long, store_id string, sku string, forecast_date date"
    request_df = create_literal_df(
        spark, [(1, args.store, args.sku, args.date)], schema
    )
    return _load_demand_model(spark, args).answer(request_df).drop("request_id")


def choices(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the stores or SKUs available for demand prediction."""
    return getattr(ForecastPanel(_load_demand_model(spark, args)), args.picker)()


def pick(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the forecast for one store and SKU on the selected date and the next 14 days."""
    return ForecastPanel(_load_demand_model(spark, args)).pick(
        args.store, args.sku, args.date
    )


def answer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict units for a table of requests."""
    return _load_demand_model(spark, args).answer(
        deduplicate_requests(spark.read.parquet(args.input))
    )


def respond(spark: SparkSession, args: Arguments) -> None:
    """Stream forecast requests from a directory, scoring each request once."""
    request_stream = stream_table(spark, args.input, "forecast_requests")
    model_path = training.demand_model_path(args.models)
    query = answer_requests(
        request_stream, model_path, args.answers, args.checkpoint, args.interval
    )
    query.awaitTermination()


def forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast daily demand for one store-SKU pair, or for every pair with sales history."""
    model = _load_demand_model(spark, args)
    if not args.pair:
        return model.forecast(Warehouse(spark, args.warehouse).read(DEMAND), args.days)
    raw_pair_df = create_literal_df(spark, [args.pair], "store_id string, sku string")
    pair_df = raw_pair_df.withColumns(
        {name: normalize_code(F.col(name)) for name in raw_pair_df.columns}
    )
    return model.forecast(pair_df, args.days).orderBy("forecast_date")


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one dashboard panel."""
    return getattr(
        Dashboard(Warehouse(spark, args.warehouse), args.start, args.end), args.panel
    )()


def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile totals across the warehouse layers."""
    return reconcile_layers(Warehouse(spark, args.warehouse))


def tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the silver and gold tables."""
    return list_tables(SqlConsole(Warehouse(spark, args.warehouse)))


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one read-only SQL statement."""
    return SqlConsole(Warehouse(spark, args.warehouse)).run(
        args.statement, args.parameter
    )


def corrupt(spark: SparkSession, args: Arguments) -> None:
    """Inject faults into clean orders and write them as a CSV log for testing."""
    write_csv_log(
        to_shuffled_log(corrupt_orders(spark.read.parquet(args.input))), args.csv
    )


def _load_demand_model(spark: SparkSession, args: Arguments) -> DemandModel:
    return DemandModel.load(spark, training.demand_model_path(args.models))


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--csv": {"required": True, "help": "CSV log: a file or a folder of files"},
    "--models": {"required": True, "help": "folder of the saved models"},
    "--input": {"required": True, "help": "Parquet table to read"},
    "--answers": {"required": True, "help": "folder of the answers"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the progress of the stream",
    },
    "--interval": {"help": "keep running with this pause, such as '5 minutes'"},
    "--window-days": {
        "type": _positive,
        "default": CHURN_WINDOW_DAYS,
        "help": "churn window",
    },
    "--delimiter": {"default": ",", "help": "field separator of the log"},
    "--single-line": {"action": "store_true", "help": "no field holds a line break"},
    "--store": {"required": True, "help": "store code"},
    "--sku": {"required": True, "help": "SKU code"},
    "--date": {
        "type": date.fromisoformat,
        "help": "default: the day after the latest sale",
    },
    "--pair": {
        "nargs": 2,
        "metavar": ("STORE", "SKU"),
        "help": "forecast only this pair",
    },
    "--days": {"type": _positive, "default": FORECAST_DAYS, "help": "days to forecast"},
    "--start": {"type": date.fromisoformat, "help": "first day of the period"},
    "--end": {"type": date.fromisoformat, "help": "last day of the period"},
    "--parameter": {"action": "append", "default": [], "help": "value for the next ?"},
    "picker": {"choices": ("stores", "skus")},
    "panel": {"choices": PANELS},
    "statement": {
        "nargs": "?",
        "default": TOP_STORES,
        "help": "default: the ten best stores",
    },
}

_COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], str] = {
    build: "--csv --warehouse --models --window-days",
    refresh: "--csv --warehouse --window-days --delimiter --single-line",
    train: "--warehouse --models",
    merge: "--input --warehouse",
    upload: "--input --warehouse",
    stream: "--csv --warehouse --checkpoint --interval",
    compact: "--warehouse",
    monitor: "--input --warehouse --checkpoint --interval",
    rescore: "--warehouse --models",
    predict: "--models --store --sku --date",
    choices: "picker --models",
    pick: "--models --store --sku --date",
    answer: "--models --input",
    respond: "--models --input --answers --checkpoint --interval",
    forecast: "--warehouse --models --pair --days",
    report: "panel --warehouse --start --end",
    reconcile: "--warehouse",
    tables: "--warehouse",
    sql: "statement --warehouse --parameter",
    corrupt: "--input --csv",
}


def make_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local", type=_positive, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=_positive, default=50, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="orderloom", description="Retail sales analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, parents=[common], help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it to Parquet."""
    args = make_parser().parse_args(argv)
    spark = local_session(args.local) if args.local else cluster_session()
    try:
        result = args.job(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.show, truncate=False)
    except (AnalysisException, OSError, ValueError) as error:
        raise SystemExit(f"orderloom: {error}") from None
