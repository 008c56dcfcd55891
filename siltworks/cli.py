"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from siltworks.jobs import Job, get_all_jobs
from siltworks.model import Run, Source, format_run_stamp
from siltworks.retail import DATABASE_SOURCES
from siltworks.session import build_session
from siltworks.sources.lake import Lake


def database_source(name: str) -> Source:
    """Look up a database source by name."""
    sources = {source.name: source for source in DATABASE_SOURCES}
    if name not in sources:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(sorted(sources))}")
    return sources[name]


def run_stamp(text: str) -> datetime:
    """Parse a run timestamp in ``yyyy-MM-dd_HH-mm-ss`` format."""
    return Run.from_stamp(text).time


_OPTION_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Source: database_source,
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser for ``siltworks JOB DATA_DIR [options]``; defaults to the lakehouse jobs."""
    parser = argparse.ArgumentParser(
        prog="siltworks", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job and write its result to ``--output``, or show the first rows if that is unset."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()

    if "run_time" in options:
        options["run"] = Run(options.pop("run_time"), options.pop("user"))
    namespace = options.pop("namespace", "")
    if options.get("lake"):
        options["lake"] = Lake(spark, options["lake"], namespace)

    result_df = job(spark, data_dir, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    default_help = "default: %(default)s"
    for name, default in (job.__kwdefaults__ or {}).items():
        if name == "lake":
            parser.add_argument(
                "--lake", help="the lake's root; default: a new scratch lake"
            )
            parser.add_argument(
                "--namespace", default="", help="prefix of the catalog schemas"
            )
        elif name == "run":
            stamp = format_run_stamp(default.time)
            parser.add_argument(
                "--run-time", type=run_stamp, default=stamp, help=default_help
            )
            parser.add_argument("--user", default=default.user, help=default_help)
        else:
            (option_type,) = typing.get_args(hints[name]) or (hints[name],)
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_PARSERS.get(option_type, option_type),
                nargs=None if option_type is hints[name] else "+",
                default=default.name if option_type is Source else default,
                help=default_help,
            )
