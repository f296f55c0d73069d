"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import PurePosixPath
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

import footfall.queries
from footfall.functions.time import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from footfall.jobs import ads, feeds, logins, orders, traffic, users
from footfall.session import build_session
from footfall.sinks.outputs import Outputs, print_labelled
from footfall.sinks.stores import read_store
from footfall.streaming import ads as live_ads
from footfall.streaming import alerts as live_alerts
from footfall.streaming import feeds as live_feeds
from footfall.streaming import logins as live_logins
from footfall.streaming import marketing as live_marketing
from footfall.streaming import messages as live_messages
from footfall.streaming import orders as live_orders
from footfall.streaming import pages as live_pages
from footfall.streaming import persons as live_persons
from footfall.streaming import traffic as live_traffic

DURATION_UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": MILLISECOND}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in `footfall.queries` with the signature `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(footfall.queries.__path__, "footfall.queries."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in query on a data directory, and print or write the full result."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; choose from: {', '.join(queries)}")
    _print_or_write(name, queries[name](spark, data_dir), output)


def export_store(spark: SparkSession, store: str, *, output: str | None = None) -> None:
    """Print the rows of a file-based keyed store, or export them as a plain table."""
    _print_or_write(PurePosixPath(store).name, read_store(spark, store), output)


def _print_or_write(name: str, df: DataFrame, output: str | None) -> None:
    if output is None:
        print_labelled(name, df)
    else:
        Outputs(df.sparkSession, output).write(name, df)


COMMANDS = (
    query,
    export_store,
    feeds.ingest_feed,
    feeds.quarantine_lines,
    feeds.ingest_whole_files,
    feeds.publish_lines,
    traffic.count_page_views,
    traffic.count_visitors,
    traffic.add_visitor_files,
    traffic.rank_items,
    traffic.rank_pages,
    traffic.backfill_traffic,
    traffic.roll_up_visitors,
    ads.count_ad_clicks,
    ads.cap_clicks_for_good,
    logins.warn_failure_pairs,
    logins.warn_failure_runs,
    orders.time_out_orders,
    orders.reconcile_payments,
    orders.confirm_payments,
    users.snapshot_users,
    users.refresh_scores,
    users.upsert_users,
    live_feeds.stream_feeds,
    live_alerts.stream_alerts,
    live_traffic.stream_page_views,
    live_traffic.stream_distinct_behaviors,
    live_traffic.stream_visitors,
    live_traffic.stream_rolling_visitors,
    live_traffic.stream_hot_items,
    live_pages.stream_hot_pages,
    live_pages.stream_revised_hot_pages,
    live_pages.stream_page_counts,
    live_marketing.stream_channel_counts,
    live_marketing.stream_marketing_totals,
    live_ads.stream_ad_clicks,
    live_logins.stream_login_alerts,
    live_orders.stream_order_outcomes,
    live_orders.stream_reconciliation,
    live_orders.stream_confirmations,
    live_orders.stream_confirmation_counts,
    live_persons.stream_age_counts,
    live_persons.stream_scores,
    live_messages.stream_archive,
    live_messages.stream_user_lookups,
    live_messages.stream_user_updates,
    live_messages.stream_user_directory,
)


def duration(text: str) -> timedelta:
    """Parse a duration such as `5s`, `10m`, `1h` or `7d`."""
    match = re.fullmatch(r"(-?[0-9]+)([a-z]+)", text)
    if match is None or match[2] not in DURATION_UNITS:
        raise ValueError(
            f"expected a whole number and one of the units {', '.join(DURATION_UNITS)}"
        )
    return int(match[1]) * DURATION_UNITS[match[2]]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="footfall", description=footfall.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for job in COMMANDS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_parameter(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Run the job selected by the parsed `args` and return its result."""
    kwargs = {
        param.name: _get_argument_value(args, param.name, param.default)
        for param in _get_job_parameters(args.job)
    }
    return args.job(spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"footfall {_to_kebab_case(args.job.__name__)}", args.master)
    try:
        run(spark, args)
    finally:
        spark.stop()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add a job parameter to `parser`. Required parameters are positional; dataclasses get one option per field."""
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **_get_argparse_options(annotation))
    elif dataclasses.is_dataclass(default):
        for field, field_type in get_type_hints(annotation).items():
            _add_parameter(
                parser, f"{name}_{field}", field_type, getattr(default, field)
            )
    else:
        help_text = f"default: {_format_value(default)}"
        parser.add_argument(
            f"--{_to_kebab_case(name)}",
            default=default,
            help=help_text,
            **_get_argparse_options(annotation),
        )


def _get_argument_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if not dataclasses.is_dataclass(default):
        return getattr(args, name)
    fields = {
        field.name: getattr(args, f"{name}_{field.name}")
        for field in dataclasses.fields(default)
    }
    return dataclasses.replace(default, **fields)


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for parsing a value of the annotated type."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is timedelta:
        return {"type": duration, "metavar": "DURATION"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is tuple:
        return {"type": lambda text: tuple(text.split(",")), "metavar": "A,B,..."}
    return {"type": annotation}


def _format_value(value: Any) -> str:
    if isinstance(value, timedelta):
        return next(
            f"{value // length}{unit}"
            for unit, length in DURATION_UNITS.items()
            if not value % length
        )
    return ",".join(value) if isinstance(value, tuple) else str(value)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
