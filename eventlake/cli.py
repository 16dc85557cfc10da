"""Command-line interface: ``python -m eventlake {list, query, job, backfill, stream, show}``."""

import argparse
import contextlib
import datetime
import inspect
import json
from collections.abc import Sequence

from eventlake import catalog
from eventlake.plans import backfill
from eventlake.session import build_session
from eventlake.sources.messages import Endpoint
from eventlake.sources.snapshots import SnapshotTable
from eventlake.streaming.runtime import TRIGGER_INTERVAL, StreamRun


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as JSON, a date such as ``2025-03-10``, or else a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    for parse in (json.loads, datetime.date.fromisoformat):
        with contextlib.suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "eventlake", description="Event analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(action=_list)

    def add_command(
        name: str, action, choices=None, output_required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input"
        )
        subparser.add_argument(
            "--output", required=output_required, help="the folder to write to"
        )
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help="see the command 'list'"
            )
            subparser.add_argument(
                "--set",
                type=_parse_parameter,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help="a parameter",
            )
        return subparser

    add_command("query", _run_query, catalog.QUERIES, output_required=False)
    add_command("job", _run_job, catalog.JOBS)

    subparser = add_command("backfill", _run_backfill)
    subparser.add_argument(
        "--jobs", nargs="+", choices=backfill.JOBS, default=list(backfill.JOBS)
    )
    subparser.add_argument("--first-day", type=datetime.date.fromisoformat)
    subparser.add_argument("--last-day", type=datetime.date.fromisoformat)
    subparser.add_argument(
        "--rerun",
        action="store_true",
        help="replace days that are already in the ledger",
    )

    subparser = add_command("stream", _run_stream, catalog.STREAMS)
    subparser.add_argument(
        "--run-id",
        help="resume this run; by default a new one is named by its start second",
    )
    subparser.add_argument(
        "--interval", default=TRIGGER_INTERVAL, help="the time between micro-batches"
    )
    subparser.add_argument(
        "--once", action="store_true", help="process what has landed and stop"
    )
    subparser.add_argument(
        "--max-input-files", type=int, help="the most files to read per micro-batch"
    )
    subparser.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="read the telemetry from a broker",
    )
    subparser.add_argument("--consumer-group", help="the broker's consumer group")
    subparser.add_argument(
        "--max-messages",
        type=int,
        help="the most messages to take from the broker per micro-batch",
    )

    subparser = subparsers.add_parser("show", help=_show_table.__doc__)
    subparser.set_defaults(action=_show_table)
    subparser.add_argument("table", help="the table's folder")
    return parser


def _list(options: argparse.Namespace) -> None:
    """list the available queries, jobs and streams"""
    for command, registry in (
        ("query", catalog.QUERIES),
        ("job", catalog.JOBS),
        ("stream", catalog.STREAMS),
    ):
        for name, function in registry.items():
            print(
                f"{command} {name}: {inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )


def _run_query(options: argparse.Namespace) -> None:
    """show a query's first rows, or write the full result to a new Parquet directory"""
    result_df = catalog.QUERIES[options.name](
        build_session(), options.data, **dict(options.set)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    """run a batch job or update a table"""
    catalog.JOBS[options.name](
        build_session(), options.data, options.output, **dict(options.set)
    )
    print(f"Job {options.name} finished; its tables are under {options.output}")


def _run_backfill(options: argparse.Namespace) -> None:
    """backfill the three main jobs day by day and show the latest ledger entries"""
    ledger_df = backfill.run_backfill(
        build_session(),
        options.data,
        options.output,
        options.jobs,
        options.first_day,
        options.last_day,
        options.rerun,
    )
    ledger_df.orderBy(
        "run_date", "job_name", "outcome", ascending=[False, True, True]
    ).show(100, truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    """start or resume a stream"""
    settings = {
        "interval": None if options.once else options.interval,
        "max_input_files": options.max_input_files,
    }
    if options.kafka:
        settings["broker"] = Endpoint.kafka_source(
            *options.kafka, options.consumer_group
        ).capped(options.max_messages)
    if options.run_id:
        run = StreamRun(options.output, options.run_id, **settings)
    else:
        run = StreamRun.new(options.output, **settings)
    print(f"Run {run.run_id} writes to {run.folder}", flush=True)
    catalog.STREAMS[options.name](
        build_session(), options.data, run, **dict(options.set)
    ).finish()


def _show_table(options: argparse.Namespace) -> None:
    """show the first rows of a job's output table"""
    SnapshotTable(build_session(), options.table).read().show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.action(options)
