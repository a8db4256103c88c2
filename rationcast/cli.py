"""Command-line interface. Run with `python -m rationcast <job> ...` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from rationcast.domain import LEVELS
from rationcast.models import DEFAULT_MODEL_TYPE, MODEL_TYPES, save_model
from rationcast.operators.features import uses_households
from rationcast.plans.forecast import (
    ForecastSettings,
    forecast_and_report,
    forecast_inputs,
    rescore,
    update_and_forecast,
)
from rationcast.plans.ingest import DeliveryStore, clean_history, open_data_folder
from rationcast.plans.report import report_newest_snapshot, write_report
from rationcast.plans.segments import save_segment_statistics
from rationcast.queries.catalog import QUERIES
from rationcast.session import build_session
from rationcast.sources import files
from rationcast.sources.snapshots import read_forecast
from rationcast.sources.tables import Inputs, read_transactions


def _parse_month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2025-04"
        ) from None


def _build_settings(args: argparse.Namespace) -> ForecastSettings:
    month_range = args.first_month, args.last_month
    return ForecastSettings(
        args.model, args.households, args.advance, *month_range, args.partitions
    )


def _load_inputs(args: argparse.Namespace, include_households: bool = True) -> Inputs:
    spark = build_session()
    inputs = open_data_folder(spark, args.data_dir, include_households)
    return (
        replace(inputs, transactions=read_transactions(spark, args.cleaned_dir))
        if args.cleaned_dir
        else inputs
    )


def _forecast(args: argparse.Namespace) -> None:
    """Train a model and save next month's forecast."""
    spark = build_session()
    if args.save_model:
        files.require_path_absent(spark, args.save_model)
    with_report = args.level == "card" and args.report
    inputs = _load_inputs(
        args, with_report or uses_households(LEVELS[args.level], args.households)
    )
    if with_report:
        run, _ = forecast_and_report(
            inputs,
            args.output,
            args.predictions_dir,
            args.reports_dir,
            _build_settings(args),
        )
    else:
        run = forecast_inputs(
            inputs, args.level, args.output, args.predictions_dir, _build_settings(args)
        )
    if args.save_model:
        save_model(spark, run.model, args.save_model, args.level)


def _run_rescore(args: argparse.Namespace) -> None:
    """Save a fresh forecast from a saved model, without training."""
    rescore(_load_inputs(args), args.model_dir, args.level, args.predictions_dir)


def _run_update(args: argparse.Namespace) -> None:
    """Add new batches, or new and grown CSV files, to a stored history, retrain and save a card forecast."""
    spark = build_session()
    update_and_forecast(
        spark,
        args.data_dir,
        args.history_dir,
        args.predictions_dir,
        _build_settings(args),
        args.output,
    )


def _run_clean(args: argparse.Namespace) -> None:
    """Repair card numbers and quarantine unusable lines, into a folder that other jobs take as --cleaned-dir."""
    inputs = open_data_folder(build_session(), args.data_dir)
    clean_history(inputs.transactions, inputs.cards, args.output).groupBy(
        "status"
    ).count().show()


def _run_report(args: argparse.Namespace) -> None:
    """Reconcile and write the five views of a saved card forecast."""
    spark = build_session()
    inputs = _load_inputs(args)
    if args.forecast:
        write_report(
            read_forecast(spark, args.forecast),
            inputs.cards,
            inputs.transactions,
            args.reports_dir,
        )
    else:
        report_newest_snapshot(
            inputs.cards, inputs.transactions, args.predictions_dir, args.reports_dir
        )


def _run_statistics(args: argparse.Namespace) -> None:
    """Describe the monthly consumption of one card type."""
    inputs = _load_inputs(args)
    save_segment_statistics(
        inputs.transactions, inputs.cards, args.output, args.card_type
    ).show()


def _load(args: argparse.Namespace) -> None:
    """Load the new CSV files of a folder into a typed store, which the other jobs take as their data folder."""
    DeliveryStore(build_session(), args.store_dir).load_folder(args.data_dir)


def _run_query(args: argparse.Namespace) -> None:
    """Run one ready-made query on a folder of Parquet tables."""
    spark = build_session()
    query = QUERIES[args.name]
    options = {"state_dir": args.state_dir} if args.state_dir else {}
    if options and "state_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} keeps no state, so it takes no --state-dir")
    result_df = query(spark, args.data_dir, **options)
    if args.output is None:
        result_df.show(truncate=False)
    else:
        with files.publishing(spark, args.output) as staging_path:
            result_df.write.parquet(staging_path)


def _list_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries and what each is for."""
    for name, query in QUERIES.items():
        print(f"{name:31} {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    data, cleaned, model, predictions, reports = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    toggle = argparse.BooleanOptionalAction
    data.add_argument("--data-dir", required=True, help="folder that holds the inputs")
    cleaned.add_argument(
        "--cleaned-dir", help="take the transactions from this output of the clean job"
    )
    model.add_argument(
        "--output",
        help="save here, in place of the forecast before, instead of under a stamped name",
    )
    model.add_argument(
        "--partitions",
        type=int,
        help="tasks that hold a tree model's training rows; part of the model",
    )
    model.add_argument("--model", choices=MODEL_TYPES, default=DEFAULT_MODEL_TYPE)
    model.add_argument(
        "--households",
        action=toggle,
        default=True,
        help="use household features at card levels",
    )
    model.add_argument(
        "--advance",
        action=toggle,
        default=False,
        help="let the last month's quantities count",
    )
    model.add_argument(
        "--first-month",
        type=_parse_month,
        help="ignore lines allotted before this yyyy-MM",
    )
    model.add_argument(
        "--last-month",
        type=_parse_month,
        help="ignore lines allotted after this yyyy-MM",
    )
    predictions.add_argument(
        "--predictions-dir",
        default="predictions",
        help="where stamped forecasts are kept",
    )
    reports.add_argument(
        "--reports-dir", default="reports", help="where stamped reports are kept"
    )

    parser = argparse.ArgumentParser(
        prog="rationcast", description="Monthly grain demand forecasts"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    forecast = add_job(
        "forecast", _forecast, data, cleaned, model, predictions, reports
    )
    forecast.add_argument("--level", choices=LEVELS, default="card")
    forecast.add_argument(
        "--report",
        action=toggle,
        default=True,
        help="follow a card forecast with its report",
    )
    forecast.add_argument("--save-model", help="also save the model at this new path")

    rescoring = add_job("rescore", _run_rescore, data, cleaned, predictions)
    rescoring.add_argument(
        "--model-dir", required=True, help="where the model was saved"
    )
    rescoring.add_argument(
        "--level", choices=LEVELS, default="card", help="the level it was trained at"
    )

    update = add_job("update", _run_update, data, model, predictions)
    update.add_argument(
        "--history-dir", required=True, help="where the history is kept from run to run"
    )

    report = add_job("report", _run_report, data, cleaned, predictions, reports)
    report.add_argument(
        "--forecast", help="report on this forecast instead of the newest"
    )

    statistics = add_job("statistics", _run_statistics, data, cleaned)
    statistics.add_argument("--card-type", default="A")
    statistics.add_argument("--output", required=True, help="new path for the CSV")

    load = add_job("load", _load, data)
    load.add_argument(
        "--store-dir",
        required=True,
        help="where the typed tables are kept from run to run",
    )

    clean = add_job("clean", _run_clean, data)
    clean.add_argument(
        "--output",
        required=True,
        help="where the clean and the quarantined lines are kept",
    )

    query = add_job("query", _run_query, data)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--state-dir",
        help="where a stream or a load keeps its state, so that a rerun resumes",
    )
    query.add_argument(
        "--output",
        help="write the result as Parquet to this new path instead of showing its top",
    )

    add_job("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rationcast").setLevel(logging.INFO)
    args.run(args)
