"""CLI entry point. Run ``python -m tillhouse``, or spark-submit this package's ``__main__.py``.

Exits with a non-zero status on any failure.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import AREAS, get_all_jobs, get_area_jobs
from tillhouse.functions.dates import require_date
from tillhouse.operators.frames import preview_rows
from tillhouse.plans.refresh import RawInputs, run_pipeline
from tillhouse.publishing.releases import MAX_NULL_SHARE, Releases
from tillhouse.session import build_session
from tillhouse.sources.folders import MAX_WHOLE_FILE_BYTES
from tillhouse.sources.landing import FILE_FEEDS
from tillhouse.sources.storage import overwrite_table
from tillhouse.streaming import layers
from tillhouse.streaming.landing import LandingFolder
from tillhouse.streaming.runtime import MAX_FILES_PER_TRIGGER, Streams


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Retail purchase feeds on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    refresh = commands.add_parser(
        "refresh", help="rebuild bronze, silver and gold from raw files"
    )
    refresh.add_argument(
        "--store", nargs="+", required=True, help="';' CSV files or folders"
    )
    refresh.add_argument(
        "--online", nargs="+", required=True, help="JSON documents or folders"
    )
    refresh.add_argument(
        "--details", nargs="+", required=True, help="'|' CSV files or folders"
    )
    refresh.add_argument("--output", required=True, help="folder for the tables")
    refresh.add_argument("--as-of", type=require_date, required=True, help="yyyy-MM-dd")
    refresh.add_argument(
        "--publish",
        action="store_true",
        help="release the tables together if their audit passes",
    )
    refresh.add_argument(
        "--max-null-share",
        type=float,
        default=MAX_NULL_SHARE,
        help="of invoices, in that audit",
    )
    refresh.add_argument(
        "--max-shrink",
        type=float,
        default=1,
        help="share of its rows that a table may lose",
    )

    withdraw = commands.add_parser(
        "withdraw", help="send readers back to the release before"
    )
    withdraw.add_argument(
        "--output", required=True, help="folder of a refresh with --publish"
    )
    withdraw.add_argument(
        "--attempt", type=int, required=True, help="the release to take back"
    )

    watch = commands.add_parser(
        "watch", help="append newly landed raw files to the layers"
    )
    watch.add_argument(
        "--store", required=True, help="landing folder of the ';' CSV files"
    )
    watch.add_argument(
        "--online", required=True, help="landing folder of the JSON documents"
    )
    watch.add_argument(
        "--details", required=True, help="landing folder of the '|' CSV files"
    )
    watch.add_argument(
        "--output", required=True, help="folder for the tables and checkpoints"
    )
    watch.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    watch.add_argument(
        "--as-of", type=require_date, help="yyyy-MM-dd; without it, stop at bronze"
    )
    watch.add_argument(
        "--max-files",
        type=int,
        default=MAX_FILES_PER_TRIGGER,
        help="of a feed in one batch",
    )
    watch.add_argument(
        "--max-whole-bytes",
        type=int,
        default=MAX_WHOLE_FILE_BYTES,
        help="larger files are split",
    )

    run = commands.add_parser("run", help="run one job over a folder of feed tables")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see the list command"
    )
    run.add_argument("--data", required=True, help="folder of the feed tables")
    run.add_argument(
        "--save", help="Parquet table for the result; without it, ten rows are shown"
    )
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="parameters of the job"
    )

    commands.add_parser("list", help="describe the jobs")
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = RawInputs.from_paths(spark, args.store, args.online, args.details)
    if not args.publish:
        run_pipeline(spark, inputs, args.output, args.as_of)
        return
    releases = Releases(spark, args.output)
    attempt = releases.attempt(inputs, args.as_of, args.max_null_share, args.max_shrink)
    if not attempt.passed:
        raise SystemExit(
            f"attempt {attempt.number} failed its audit: {attempt.broken_rules}"
        )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    release = Releases(spark, args.output).withdraw(args.attempt)
    print(
        f"readers now find attempt {release.attempt}"
        if release
        else "nothing is published now"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    runner = Streams(spark, args.output, args.interval)
    folders = [
        LandingFolder(runner, path, feed, args.max_files, args.max_whole_bytes)
        for path, feed in zip((args.store, args.online, args.details), FILE_FEEDS)
    ]
    store, online, details = (folder.texts() for folder in folders)

    def start_stages() -> Iterator[list[StreamingQuery]]:
        yield [folder.start_splitting() for folder in folders]
        if args.as_of:
            yield from layers.start_all_layers(
                runner, store, online, details, args.as_of
            )
        else:
            purchase_queries = layers.start_bronze_purchases(runner, store, online)
            yield [*purchase_queries, *layers.start_bronze_details(runner, details)]

    runner.run_chain(start_stages())


def _parse_job_settings(job, settings: Sequence[str]) -> dict[str, int | float | str]:
    """Parse ``name=value`` pairs, casting values whose parameter has an int or float default."""
    defaults = {
        name: parameter.default for name, parameter in _optional_parameters(job).items()
    }
    overrides = dict(setting.partition("=")[::2] for setting in settings)
    unknown = sorted(overrides.keys() - defaults.keys())
    if unknown:
        raise ValueError(f"{job.__name__} takes {sorted(defaults)}, not {unknown}")
    numeric_types = {
        name: type(value)
        for name, value in defaults.items()
        if type(value) in (int, float)
    }
    return {
        name: numeric_types.get(name, str)(text) for name, text in overrides.items()
    }


def _optional_parameters(job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    result = job(spark, args.data, **_parse_job_settings(job, args.settings))
    if args.save:
        overwrite_table(result, args.save)
    else:
        preview_rows(result).show(truncate=False)


def _list_jobs() -> None:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name}({', '.join(_optional_parameters(job))})")
            print(f"      {inspect.getdoc(job).splitlines()[0]}")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse arguments, allowing job settings anywhere (argparse needs them next to the job name)."""
    parser = _build_parser()
    args, extra_args = parser.parse_known_args(argv)
    if args.command == "run" and not any(arg.startswith("-") for arg in extra_args):
        args.settings = [*args.settings, *extra_args]
    elif extra_args:
        parser.error(f"unrecognized arguments: {' '.join(extra_args)}")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    commands = {
        "refresh": _refresh,
        "withdraw": _withdraw,
        "watch": _watch,
        "run": _run,
    }
    commands[args.command](SparkSession.getActiveSession() or build_session(), args)
