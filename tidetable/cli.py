"""Command-line interface for listing jobs, or running one and saving its result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tidetable import plans, streaming
from tidetable.scratch import cleanup_scratch
from tidetable.session import build_session
from tidetable.sources.output import JobOutput

Job = Callable[..., DataFrame]

# Accepted names for the job parameter that specifies the input location.
SOURCE_PARAMS = ("data_dir", "folder", "url")


def find_jobs(source_params: Sequence[str] = SOURCE_PARAMS) -> dict[str, Job]:
    """Discover the jobs in all batch and streaming modules, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(
                importlib.import_module(module_info.name), source_params
            )
    return jobs


def find_module_jobs(
    module: ModuleType, source_params: Sequence[str] = SOURCE_PARAMS
) -> dict[str, Job]:
    """Find a module's public DataFrame functions that require only a session and a source."""
    return {
        func.__name__: func
        for func in filter(inspect.isfunction, vars(module).values())
        if func.__module__ == module.__name__ and _is_job(func, source_params)
    }


def _is_job(func: Job, source_params: Sequence[str]) -> bool:
    signature = inspect.signature(func)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required in [["spark", source_param] for source_param in source_params]
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )


def summary(job: Job) -> str:
    """Return the first paragraph of the job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


def run_job(
    spark: SparkSession, job: Job, source: str, output_dir: str | None, options: Mapping
) -> DataFrame:
    """Run the job and, if ``output_dir`` is set, save the result to a table named after it."""
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        options = {**options, "output_dir": output_dir}
    result_df = job(spark, source, **options)
    if not output_dir:
        return result_df
    table = JobOutput(spark, output_dir).table(job.__name__)
    table.overwrite(result_df)
    return table.read()


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tidetable", description="Run a job on Spark.")
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave it out to list all jobs"
    )
    parser.add_argument(
        "source", nargs="?", help="a folder of tables or files, or an address"
    )
    parser.add_argument(
        "--output-dir", help="where to save the result and the job's reports"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, as JSON or plain text, such as cached=true",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments, then list the jobs or run one. ``jobs`` defaults to ``find_jobs()``."""
    parser, jobs = _build_parser(), jobs or find_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        print("\n".join(f"{name}: {summary(job)}" for name, job in jobs.items()))
        return
    if args.job not in jobs:
        parser.error(
            f"unknown job {args.job!r}; run without arguments to list the jobs"
        )
    if args.source is None:
        parser.error("the job needs a source")
    job, options = jobs[args.job], dict(args.set)
    _, _, *optional_params = inspect.signature(job).parameters
    valid_options = [name for name in optional_params if name != "output_dir"]
    if unknown := [name for name in options if name not in valid_options]:
        parser.error(
            f"{args.job} has no argument {unknown[0]!r}; it takes {valid_options}"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tidetable").setLevel(logging.INFO)
    spark = build_session(f"tidetable {args.job}", args.master)
    try:
        run_job(spark, job, args.source, args.output_dir, options).show(
            args.show, truncate=40
        )
    finally:
        cleanup_scratch(spark)
        spark.stop()
