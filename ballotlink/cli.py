"""Command-line interface to list and run batch jobs, import files as tables, and watch folders."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ballotlink.errors import JobError
from ballotlink.jobs import JOB_GROUPS, JOBS
from ballotlink.layouts import TABLE_SCHEMAS
from ballotlink.plans.registry import require_snapshot
from ballotlink.session import build_session
from ballotlink.sources.csv_scan import ENCODINGS, LATIN_1, Dialect
from ballotlink.sources.importing import import_table
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table
from ballotlink.streaming import collection, upkeep
from ballotlink.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    await_queries,
    read_file_stream,
    read_table_stream,
)


@dataclass(frozen=True)
class _StreamInputs:
    """Reader for a streaming job's static tables and its streams from inbox subfolders."""

    spark: SparkSession
    data_dir: str
    inbox: str

    def static(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def arriving(self, table: str) -> DataFrame:
        folder = f"{self.inbox}/{table}"
        if table == "batch_files":
            return read_file_stream(self.spark, folder)
        return read_table_stream(self.spark, folder, table)


# Streaming job name -> (start function, builder for the arguments that precede the store).
_STREAMS = {
    "file_intake": (
        collection.start_file_intake,
        lambda reader: [reader.arriving("batch_files")],
    ),
    "distinct_profiles": (
        collection.start_distinct_profiles,
        lambda reader: [reader.arriving("profiles")],
    ),
    "duplicate_quarantine": (
        collection.start_duplicate_quarantine,
        lambda reader: [reader.arriving("profiles")],
    ),
    "collection_progress": (
        collection.start_collection_progress,
        lambda reader: [reader.arriving("profiles")],
    ),
    "registry_routing": (
        collection.start_registry_routing,
        lambda reader: [reader.arriving("profiles"), reader.static("registry")],
    ),
    "corrections": (
        upkeep.start_corrections,
        lambda reader: [reader.arriving("corrections"), reader.static("delivered")],
    ),
    "withdrawal_alerts": (
        upkeep.start_withdrawal_alerts,
        lambda reader: [
            reader.arriving("registry"),
            f"{reader.inbox}/manifests",
            reader.static("delivered"),
        ],
    ),
    "review_pairs": (
        upkeep.start_review_pairs,
        lambda reader: [reader.arriving("profiles"), reader.arriving("reviews")],
    ),
}


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _parse_options(job: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` settings, keeping string options as is and decoding others as JSON."""
    known_options, options = _get_job_options(job), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known_options:
            raise JobError(
                f"{job.__name__} has no option {name!r}; it has {list(known_options)}"
            )
        is_string = known_options[name].annotation in (str, str | None)
        try:
            options[name] = value if is_string else json.loads(value)
        except json.JSONDecodeError as error:
            raise JobError(f"the value of {name} is not JSON: {value!r}") from error
    return options


def _list(_: argparse.Namespace) -> None:
    for title, jobs in JOB_GROUPS.items():
        print(title)
        for job in jobs:
            options = "".join(
                f" [{name}={p.default}]" for name, p in _get_job_options(job).items()
            )
            print(f"  {job.__name__}{options}\n      {job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = _parse_options(job, arguments.set)
    spark = build_session()
    if snapshot_param := _get_job_options(job).get("snapshot"):
        registry_df = read_table(spark, arguments.data, "registry")
        require_snapshot(registry_df, options.get("snapshot", snapshot_param.default))
    store = Store(spark, arguments.out)
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, arguments.data, store.root.path, **options)
    else:
        result_df = store.save(job(spark, arguments.data, **options), arguments.job)
    result_df.show(arguments.show)
    print(f"Outputs are in {store.root.path}")


def _import(arguments: argparse.Namespace) -> None:
    import_table(
        build_session(),
        arguments.path,
        arguments.table,
        arguments.data,
        dict(setting.partition("=")[::2] for setting in arguments.set),
        Dialect(
            arguments.separator,
            arguments.encoding,
            arguments.multiline,
            arguments.fallback,
        ),
    )


def _watch(arguments: argparse.Namespace) -> None:
    spark = build_session()
    start_stream, build_inputs = _STREAMS[arguments.stream]
    inputs = build_inputs(_StreamInputs(spark, arguments.data, arguments.inbox))
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else AVAILABLE_NOW_TRIGGER
    )
    await_queries(start_stream(*inputs, Store(spark, arguments.out), trigger))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ballotlink", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the batch jobs").set_defaults(
        command=_list
    )

    def add_command(
        name: str, command: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, "run a batch job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--out", help="the output folder; by default a new one")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    run_parser.add_argument(
        "--show", type=int, default=10, help="how many result rows to print"
    )

    import_parser = add_command(
        "import", _import, "make or replace an input table from CSV files"
    )
    import_parser.add_argument("table", choices=TABLE_SCHEMAS, metavar="TABLE")
    import_parser.add_argument("path", help="a file or a folder")
    import_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="COLUMN=VALUE",
        help="fill an absent column",
    )
    import_parser.add_argument("--separator", help="by default found for each file")
    import_parser.add_argument(
        "--encoding", choices=ENCODINGS, help="by default found for each file"
    )
    import_parser.add_argument(
        "--fallback",
        choices=ENCODINGS,
        default=LATIN_1,
        help="for files that are not UTF-8",
    )
    import_parser.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether values may hold line breaks; if not, every line is a record",
    )

    watch_parser = add_command("watch", _watch, "run a streaming job")
    watch_parser.add_argument("stream", choices=_STREAMS)
    watch_parser.add_argument(
        "--inbox", required=True, help="has a subfolder per arriving table"
    )
    watch_parser.add_argument(
        "--out", required=True, help="the output folder, which keeps the progress"
    )
    watch_parser.add_argument(
        "--every", help='keep running, such as "1 minute"; by default catch up once'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ballotlink").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
