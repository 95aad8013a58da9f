"""Command line: run the monthly forecasting job, or bring the streamed ED counts up to date.

    python -m monthcast run --tables DIR --as-of 2024-10-15 --output DIR
    python -m monthcast stream-ed --feed DIR --tables DIR --work DIR

The session comes from the environment (``spark-submit`` settings, or a
local session when run directly).
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from monthcast.operators.forecast import Horizon
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.plans.run import monthly_forecast_run
from monthcast.session import recommended_conf
from monthcast.streaming.counts import ed_counts_from_feed


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("monthcast").config("spark.ui.enabled", "false")
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _month(text: str | None) -> date | None:
    return date.fromisoformat(f"{text}-01") if text else None


def run_settings(args: argparse.Namespace) -> ForecastRun:
    """The run that the command line describes."""
    no_month_left_out = args.immature_month == "none"
    return DEFAULT_RUN.with_(
        as_of=args.as_of,
        horizon=Horizon(args.horizon_start, args.horizon_end),
        exclude_years=DEFAULT_RUN.exclude_years if args.exclude_year is None else tuple(y for y in args.exclude_year if y),
        drop_immature_month=not no_month_left_out,
        immature_month=None if no_month_left_out else _month(args.immature_month),
        one_plus_anchor=_month(args.one_plus_anchor),
    )


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    """Reads the command line."""
    parser = argparse.ArgumentParser(prog="monthcast")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run the monthly forecasting job and store its outputs")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet extracts")
    run.add_argument("--as-of", required=True, type=date.fromisoformat, help="run date, yyyy-mm-dd")
    run.add_argument("--output", required=True, help="root folder of the stored outputs")
    run.add_argument("--horizon-start", type=date.fromisoformat, default=DEFAULT_RUN.horizon.start)
    run.add_argument("--horizon-end", type=date.fromisoformat, default=DEFAULT_RUN.horizon.end)
    run.add_argument(
        "--exclude-year", type=int, action="append", help="calendar year to leave out, repeatable (default 2020); 0 for none"
    )
    run.add_argument(
        "--immature-month",
        help="month (yyyy-mm) of the 1+ day admissions to leave out, or 'none' (default: the month before the run date)",
    )
    run.add_argument("--one-plus-anchor", help="month (yyyy-mm) that 1+ day admissions are forecast from")

    stream = sub.add_parser("stream-ed", help="bring the streamed main-ED monthly counts up to date")
    stream.add_argument("--feed", required=True, help="folder receiving ED attendance files")
    stream.add_argument("--tables", required=True, help="folder holding the calendar extract")
    stream.add_argument("--work", required=True, help="folder for the checkpoint and the count store")

    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    """Runs the job that the command line names."""
    args = parse(argv)
    spark = _session()
    if args.command == "run":
        monthly_forecast_run(spark, args.tables, run_settings(args), output_dir=args.output).show(truncate=False)
    else:
        ed_counts_from_feed(spark, args.feed, args.tables, args.work).orderBy("month_start", "department_type").show(
            200, truncate=False
        )


if __name__ == "__main__":
    main()
