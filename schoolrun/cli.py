"""Command-line interface. Arguments are validated before Spark starts or any data is read."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from schoolrun.catalog import get_queries, get_store_name, requires_store
from schoolrun.operators.cleaning import with_slot
from schoolrun.operators.closings import ALLOWED_LATENESS_S, Clock
from schoolrun.operators.reports import select_reports
from schoolrun.plans.export_load import ExportStore
from schoolrun.plans.reports import write_export_report
from schoolrun.scratch import scratch_scope
from schoolrun.session import build_session
from schoolrun.sinks.table import Table
from schoolrun.sources.exports import scan_exports
from schoolrun.sources.tables import archive, stream_folder
from schoolrun.sources.topic import read_messages
from schoolrun.streaming import alerts, landing, predictions, serving, windows
from schoolrun.streaming.latency import InstrumentedReport
from schoolrun.streaming.monitor import monitor
from schoolrun.streaming.reports import select_settings, start_reports
from schoolrun.streaming.run import Run

# Streaming jobs that consume either the message feed or a directory of archived records. Each
# parameter with a numeric default is exposed as a CLI option.
_FEED_JOBS = {
    "land": landing.start_landing,
    "dedupe": landing.start_deduplication,
    "scores": serving.start_score_table,
    "frequent": serving.start_company_counters,
    "sliding": windows.start_window_totals,
    "silences": alerts.start_silence_alerts,
}
_RECORD_JOBS = {
    "episodes": windows.start_route_episodes,
    "score-alerts": alerts.start_score_alerts,
    "follow-ups": alerts.start_follow_up_alerts,
}
# Jobs that bootstrap from an input table before consuming the feed, paired with the table's reader.
_BOOTSTRAPPED_JOBS = {
    "backfill": (serving.start_backfilled_averages, serving.exported_delays),
    "baseline-alerts": (alerts.start_baseline_alerts, archive),
    "delay-warnings": (predictions.start_long_delay_warnings, archive),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _run_live_reports(arguments: argparse.Namespace) -> None:
    """Run live reports on the feed, writing each to its own text file."""
    settings = select_settings(arguments.queries, arguments.hours)
    with _create_run(arguments) as run:
        messages = _read_message_stream(run, arguments)
        reports = start_reports(
            messages, run, settings, arguments.allowance, arguments.max_ahead
        )
        if arguments.monitor:
            monitor(run, reports)


def _latency(arguments: argparse.Namespace) -> None:
    """Run instrumented reports on the feed and print each window's latency."""
    with _create_run(arguments) as run:
        messages = _read_message_stream(run, arguments)
        for report, hours in select_settings(arguments.queries, arguments.hours):
            InstrumentedReport(
                messages, run, report, hours, arguments.clock, arguments.allowance
            )


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that maintains a table, and print the table's path."""
    parameters = {
        name: getattr(arguments, name)
        for name in _get_numeric_defaults(arguments.start)
    }
    with _create_run(arguments) as run:
        history = (
            [arguments.history(run.spark, arguments.data)] if arguments.history else []
        )
        print(
            arguments.start(
                *history, arguments.read(run, arguments), run, **parameters
            ).path
        )


def _report(arguments: argparse.Namespace) -> None:
    """Write text reports from a directory of export files."""
    lines = scan_exports(build_session(), arguments.exports)
    for report in select_reports(arguments.queries):
        write_export_report(lines, report, arguments.output, arguments.hours)


def _load(arguments: argparse.Namespace) -> None:
    """Incrementally load new export files into the incident table."""
    ExportStore(build_session(), arguments.output).load(
        arguments.exports
    ).ledger().show()


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    query_fn = get_queries()[arguments.name]
    if arguments.store and not requires_store(query_fn):
        raise SystemExit(
            f"{arguments.name} has no tables of its own to keep in --store"
        )
    store_path = f"{arguments.store}/{get_store_name(arguments.name)}"
    store_kwargs = {"store": store_path} if arguments.store else {}
    spark = build_session()
    with scratch_scope(spark):
        _write_or_show(
            query_fn(spark, arguments.data, **store_kwargs), arguments.output
        )


def _table(arguments: argparse.Namespace) -> None:
    """Show a stored table, export it as plain Parquet, or list its obsolete directories."""
    table = Table(build_session(), arguments.path)
    if arguments.retired:
        for directory in table.retired_folders():
            print(directory)
    else:
        _write_or_show(table.read(), arguments.output)


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in get_queries().items():
        print(f"{name}: {_get_doc_summary(query_fn)}")


def _create_run(arguments: argparse.Namespace) -> Run:
    return Run(build_session(), arguments.output, arguments.fresh, arguments.every)


def _read_message_stream(run: Run, arguments: argparse.Namespace) -> DataFrame:
    return read_messages(run.spark, arguments.source, dict(arguments.option))


def _read_record_stream(run: Run, arguments: argparse.Namespace) -> DataFrame:
    options = dict(arguments.option)
    return with_slot(
        stream_folder(run.spark, arguments.source, "incident_archive", options)
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_numeric_defaults(function: Callable) -> dict[str, int | float]:
    parameters = inspect.signature(function).parameters.values()
    return {p.name: p.default for p in parameters if isinstance(p.default, int | float)}


def _non_negative_int(text: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def _positive_int(text: str) -> int:
    if (number := _non_negative_int(text)) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not positive")
    return number


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--queries",
        nargs="+",
        type=_non_negative_int,
        help="1 boroughs, 2 reasons, 3 companies; any other number means 1 (default: all)",
    )
    parser.add_argument(
        "--hours",
        nargs="+",
        type=_positive_int,
        help="window sizes (default: the usual ones)",
    )


def _add_allowed_lateness_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--allowance",
        type=_positive_int,
        default=ALLOWED_LATENESS_S,
        help="seconds of disorder to wait for (default: %(default)s)",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="kafka://host:port/topic, exports:<folder> or a folder",
    )
    parser.add_argument(
        "--output", required=True, help="folder for results and checkpoints"
    )
    parser.add_argument(
        "--fresh", action="store_true", help="start over instead of resuming"
    )
    parser.add_argument(
        "--every", help='keep polling, as in "10 seconds" (default: end when done)'
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of the source",
    )


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--exports", required=True, help="folder of export files")
    parser.add_argument("--output", required=True, help="folder for the results")


def _add_parquet_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for Parquet output (default: print some rows)"
    )


def _add_stream_jobs(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True)
    for name, start, read, history in (
        *(
            (name, start, _read_message_stream, None)
            for name, start in _FEED_JOBS.items()
        ),
        *(
            (name, start, _read_record_stream, None)
            for name, start in _RECORD_JOBS.items()
        ),
        *(
            (name, start, _read_message_stream, history)
            for name, (start, history) in _BOOTSTRAPPED_JOBS.items()
        ),
    ):
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(start), description=inspect.getdoc(start)
        )
        job_parser.set_defaults(start=start, read=read, history=history)
        _add_stream_options(job_parser)
        if history:
            job_parser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        for parameter, default in _get_numeric_defaults(start).items():
            job_parser.add_argument(
                f"--{parameter.replace('_', '-')}",
                type=float if isinstance(default, float) else _positive_int,
                default=default,
                help="default: %(default)s",
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "schoolrun", description="School bus delay analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_get_doc_summary(command))
        subparser.set_defaults(command=command)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    live_options = (
        _add_stream_options,
        _add_report_options,
        _add_allowed_lateness_option,
    )
    live_parser = add_command("live", _run_live_reports, *live_options)
    live_parser.add_argument(
        "--monitor", action="store_true", help="keep a table of latency and rates"
    )
    live_parser.add_argument(
        "--max-ahead",
        type=_positive_int,
        help="quarantine incidents dated more seconds after their arrival (default: no limit)",
    )
    add_command("latency", _latency, *live_options).add_argument(
        "--clock", type=Clock, choices=list(Clock), default=Clock.WALL
    )
    add_command("stream", _stream, _add_stream_jobs)
    add_command("report", _report, _add_export_options, _add_report_options)
    add_command("load", _load, _add_export_options)
    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query, _add_parquet_output_option)
    query_parser.add_argument("name", choices=get_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--store", help="folder in which queries keep their tables between runs"
    )

    table_parser = add_command("table", _table, _add_parquet_output_option)
    table_parser.add_argument("path", help="folder of the table")
    table_parser.add_argument(
        "--retired", action="store_true", help="list folders instead of rows"
    )
    return parser
