"""Command-line interface: ``feedlens <job> --option value ...``.

Options are generated from each job's function signature, so the two stay in sync. A config
dataclass parameter expands to one option per field, such as ``--uplift-min-views``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.periods import Period
from feedlens.plans import (
    alerts,
    campaigns,
    dashboards,
    database_import,
    database_report,
    experiments,
    forecasts,
    ingest,
    morning_reports,
    power_study,
    slice_report,
    user_summary,
)
from feedlens.queries.catalog import run_query
from feedlens.session import build_session
from feedlens.streaming import closing
from feedlens.streaming import jobs as streams

JOBS: dict[str, Callable[..., object]] = {
    "query": run_query,
    "load-feed-lines": ingest.load_feed_lines,
    "load-message-lines": ingest.load_message_lines,
    "import-logs": database_import.import_logs,
    "check-logs": ingest.check_logs,
    "slice-report": slice_report.load_daily_report,
    "backfill-slice-report": slice_report.backfill_report,
    "restate-slice-report": slice_report.restate_report,
    "user-summary": user_summary.merge_user_summary,
    "publish-slice-report": database_report.publish_slice_report,
    "publish-group-activity": database_report.publish_group_activity,
    "feed-report": morning_reports.send_feed_report,
    "app-report": morning_reports.send_app_report,
    "user-export": morning_reports.export_users,
    "catch-up-digests": morning_reports.catch_up_digests,
    "alert-check": alerts.check_for_alerts,
    "dashboards": dashboards.refresh_dashboards,
    "explain-drop": dashboards.explain_drop,
    "aa-test": experiments.run_aa_test,
    "ab-test": experiments.run_ab_test,
    "linearized-test": experiments.run_linearized_test,
    "scorecards": experiments.run_scorecards,
    "bootstrap": experiments.run_bootstrap,
    "power-study": power_study.run_power_study,
    "campaign-impact": campaigns.run_campaign_impact,
    "dau-forecast": forecasts.run_dau_forecast,
    "slice-forecast": forecasts.run_slice_forecast,
    "model-comparison": forecasts.run_model_comparison,
    "posterior-forecast": forecasts.run_posterior_forecast,
    "stream-feed-lines": streams.stream_feed_lines,
    "stream-message-lines": streams.stream_message_lines,
    "stream-daily-kpis": streams.stream_daily_kpis,
    "stream-both-dau": streams.stream_both_dau,
    "stream-scorecard": streams.stream_experiment_scorecard,
    "stream-windows": streams.stream_monitor_windows,
    "stream-alerts": streams.stream_alerts,
    "stream-closed-days": closing.stream_closed_days,
    "stream-closed-windows": closing.stream_closed_windows,
}


def _parse_int_list(text: str) -> tuple[int, ...]:
    return tuple(int(part) for part in text.split(","))


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in text.split(","))


# Maps each parameter type to its parser and argparse metavar.
VALUE_TYPES: dict[object, tuple[Callable[[str], object], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    Period: (Period.parse, "DATE..DATE"),
    tuple: (_parse_int_list, "N,N"),
    Mapping: (_parse_key_value_pairs, "KEY=VALUE,..."),
}


def _get_typed_parameters(
    target: Callable[..., object],
) -> list[tuple[inspect.Parameter, object]]:
    """Return a callable's (parameter, type) pairs, skipping the SparkSession. Unions resolve to their first type."""
    hints = typing.get_type_hints(target)
    typed_params = []
    for param in inspect.signature(target).parameters.values():
        type_hint = hints[param.name]
        if type_hint is not SparkSession:
            typed_params.append(
                (
                    param,
                    (
                        typing.get_args(type_hint)[0]
                        if isinstance(type_hint, UnionType)
                        else type_hint
                    ),
                )
            )
    return typed_params


def _is_config_dataclass(type_hint: object) -> bool:
    return dataclasses.is_dataclass(type_hint) and type_hint not in VALUE_TYPES


def _get_argparse_kwargs(type_hint: object) -> dict[str, object]:
    """Return the ``add_argument`` kwargs that parse and validate one value of the given type."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin is typing.Literal:
        return {"choices": type_args}
    parse, metavar = VALUE_TYPES[origin or type_hint]

    def convert(text: str) -> object:
        try:
            value = parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
        if (
            origin is tuple
            and Ellipsis not in type_args
            and len(value) != len(type_args)
        ):
            raise argparse.ArgumentTypeError(f"expected {len(type_args)} numbers")
        return value

    return {"type": convert, "metavar": metavar}


def _add_options(
    parser: argparse.ArgumentParser, target: Callable[..., object], prefix: str = ""
) -> None:
    for param, type_hint in _get_typed_parameters(target):
        name = prefix + param.name
        if _is_config_dataclass(type_hint):
            _add_options(parser, type_hint, f"{name}_")
            continue
        is_sequence = typing.get_origin(type_hint) is Sequence
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **_get_argparse_kwargs(
                typing.get_args(type_hint)[0] if is_sequence else type_hint
            ),
            nargs="+" if is_sequence else None,
            required=param.default is param.empty,
            default=argparse.SUPPRESS,
            help=(
                f"default: {param.default}"
                if isinstance(param.default, (str, int, float))
                else None
            ),
        )


def _build_arguments(
    target: Callable[..., object], options: Mapping[str, object], prefix: str = ""
) -> dict[str, object]:
    kwargs = {}
    for param, type_hint in _get_typed_parameters(target):
        name = prefix + param.name
        if _is_config_dataclass(type_hint):
            kwargs[param.name] = type_hint(
                **_build_arguments(type_hint, options, f"{name}_")
            )
        elif name in options:
            kwargs[param.name] = options[name]
    return kwargs


def parse_command(argv: Sequence[str] | None = None) -> tuple[str, dict[str, object]]:
    """Parse the command line into a job name and its keyword arguments."""
    parser = argparse.ArgumentParser(
        "feedlens",
        description="Metrics, experiments and forecasts for a feed and a messenger. Dates and times are UTC.",
        epilog="@FILE reads more arguments from a file, one per line, which keeps passwords out of sight.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0].replace("%", "%%"), description=text
        )
        _add_options(subparser, job)
    options = vars(parser.parse_args(argv))
    return options["job"], _build_arguments(JOBS[options["job"]], options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job to completion and show the first rows if it returns a DataFrame."""
    job_name, kwargs = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    result = JOBS[job_name](build_session(f"feedlens {job_name}"), **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
