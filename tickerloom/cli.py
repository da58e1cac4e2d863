"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import (
    brokers,
    evening,
    exports,
    financials,
    imports,
    listings,
    maintenance,
    quotes,
    screening,
    statements,
    summaries,
    training,
    withdrawals,
)
from tickerloom.plans.catalog import QUERIES
from tickerloom.sinks.table import overwrite_table
from tickerloom.streaming import aggregates, alerts, ingest, matching, ratios
from tickerloom.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query against a directory of the standard Parquet tables."""
    result_df = QUERIES[name](spark, data_dir)
    return overwrite_table(result_df, output) if output else result_df


JOBS = {
    "build-symbol-list": listings.build_symbol_list,
    "update-symbol-history": listings.update_symbol_history,
    "archive-quotes": quotes.archive_quotes,
    "verify-archive": quotes.verify_archive,
    "repair-archive": quotes.repair_archive,
    "retrieve-snapshot": quotes.retrieve_snapshot,
    "load-quotes": quotes.load_quotes,
    "merge-quotes-by-date": quotes.merge_quotes_by_date,
    "withdraw-misdated": withdrawals.withdraw_misdated,
    "update-screen": screening.update_screen,
    "screen": screening.screen_watchlist,
    "export-candles": screening.export_candles,
    "export-histories": screening.export_histories,
    "daily-close": evening.daily_close,
    "load-broker-reports": brokers.load_reports,
    "repair-broker-days": brokers.repair_days,
    "summarize-broker-reach": brokers.summarize_reach,
    "extract-tables": statements.extract_tables,
    "load-statements": statements.load_statements,
    "ratios": statements.company_ratios,
    "answer-ratio-requests": statements.answer_ratio_requests,
    "load-revenue": summaries.load_revenue,
    "load-balance": summaries.load_balance,
    "load-income": summaries.load_income,
    "load-dividends": summaries.load_dividends,
    "load-financial-pages": financials.load_financial_pages,
    "combine-fundamentals": summaries.combine_fundamentals,
    "train-breakout-model": training.train_breakout_model,
    "score-open-breakouts": training.score_open_breakouts,
    "cluster-brokers": training.cluster_brokers,
    "forecast-revenue": training.forecast_revenue,
    "learn-return-factors": training.learn_return_factors,
    "stream-quotes": ingest.ingest_quotes,
    "stream-broker-reports": ingest.ingest_reports,
    "stream-alerts": alerts.alert_on_breakouts,
    "stream-latest-quotes": aggregates.track_latest_quotes,
    "stream-weekly-flows": aggregates.track_weekly_flows,
    "stream-report-coverage": aggregates.track_report_coverage,
    "stream-statement-ratios": ratios.track_statement_ratios,
    "stream-feed-matches": matching.match_feeds,
    "adopt-history": maintenance.adopt_history,
    "import-dump": imports.import_dump,
    "export": exports.export_store,
    "compact": maintenance.compact_table,
    "rewrite": maintenance.rewrite_table,
    "batches": maintenance.list_batches,
    "view": maintenance.view_table,
}
_READ_ONLY_JOBS = {
    quotes.verify_archive,
    quotes.retrieve_snapshot,
    maintenance.list_batches,
    maintenance.view_table,
}

_OPTION_HELP = {
    "archive": "the archive of quote snapshots",
    "as_of": "the day on which the question is asked",
    "bars": "a Parquet folder in which daily bars land",
    "cutoff": "the first day that is held out from training",
    "dump": "a SQL text dump: one file or a folder of its parts",
    "existing": "the Parquet table to start from",
    "held_out": "latest months kept back as a test; 0 forecasts the future",
    "hits": "where to write the symbols that pass",
    "long": "bars in the long average",
    "losses": "whether snapshots that cannot be restored go on blocking the archive",
    "model": "where the model is saved",
    "opening_bars": "a price store from which a new store is first filled",
    "output": "where to write the result",
    "pages": "landed pages: a folder of files or a .parquet table",
    "period": "a month, or for seasonal pages a season",
    "reports": "landed broker reports: a folder of files or a .parquet table",
    "requests": "a Parquet table of ratio requests",
    "responses": "a Parquet table of the quote feed's answers",
    "run_id": "a name for this run, such as its date; repeat it to resume",
    "short": "bars in the short average",
    "since": "the earliest archived date to load",
    "small_rows": "a batch with fewer rows is small (default: a quarter of the table)",
    "snapshots": "landed quote snapshots: a folder of files or a .parquet table",
    "store": "the price or broker store",
    "trades": "a Parquet folder in which broker records land",
    "watchlist": "the symbol list: headerless CSV or a .parquet table",
}

_DATE_ARGUMENT = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENT_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    datetime.date: _DATE_ARGUMENT,
    datetime.date | None: _DATE_ARGUMENT,
    list[str]: {"nargs": "+"},
    list[str] | None: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and query."""
    parser = argparse.ArgumentParser(
        "tickerloom", description="Equity-market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = _add_command(subparsers, name, job)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        _add_show_option(subparser, 20 if job in _READ_ONLY_JOBS else 0)

    query_parser = _add_command(subparsers, "query", run_query)
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in QUERIES.items():
        subparser = _add_command(query_subparsers, name, query)
        subparser.set_defaults(job=run_query, name=name)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the standard tables"
        )
        subparser.add_argument("--output", help=_OPTION_HELP["output"])
        _add_show_option(subparser, 20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the Spark session provided by `spark-submit`, or in a local session."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    n_rows_to_show = options.pop("show")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    result_df = job(SparkSession.builder.getOrCreate(), **options)
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=False)


def _add_command(subparsers, name: str, func) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_show_option(parser: argparse.ArgumentParser, default: int) -> None:
    parser.add_argument(
        "--show", type=int, default=default, metavar="N", help="print N rows"
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        parser.add_argument(
            "--interval", help="keep running, and look this often: '1 minute'"
        )
        return
    kwargs = dict(_ARGUMENT_TYPES.get(parameter.annotation, {}))
    if typing.get_origin(parameter.annotation) is typing.Literal:
        kwargs["choices"] = typing.get_args(parameter.annotation)
    kwargs["help"] = _OPTION_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs["default"] = parameter.default
        kwargs["help"] += " (default: %(default)s)"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
