"""Command-line interface: ``musterbook JOB SOURCE [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook import incremental, matching, models, plans, quality, reports, streaming
from musterbook import schemas as s
from musterbook.session import create_cluster_session, create_local_session
from musterbook.streaming.runner import read_parquet_stream

# The table that defines the input schema of each streaming job.
STREAM_INPUT_TABLES = {
    streaming.stream_bronze_landing: s.FEED_LINES,
    streaming.stream_silver_attendance: s.RAW_ATTENDANCE,
    streaming.stream_daily_turnout: s.RAW_ATTENDANCE,
    streaming.stream_current_rank: s.RAW_RANKS,
    streaming.stream_reporting_lag: s.ATTENDANCE_UPDATES,
}

_CONVERTERS = {"int": int, "date": date.fromisoformat}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    packages = (plans, quality, incremental, streaming, reports, matching, models)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="musterbook", description="Run a warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        if job in STREAM_INPUT_TABLES:
            subparser.add_argument("inbox", help="folder in which Parquet files arrive")
            subparser.add_argument("--files-per-batch", type=int)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=_CONVERTERS.get(parameter.annotation, str),
                    default=parameter.default,
                )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default its top is shown",
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def run(
    spark: SparkSession, job: str, output: str | None = None, **options: object
) -> None:
    """Run a job and write its result to ``output`` as Parquet, or show the first rows if no path is given."""
    job_fn = get_jobs()[job]
    if job_fn in STREAM_INPUT_TABLES:
        stream_df = read_parquet_stream(
            spark,
            options.pop("inbox"),
            STREAM_INPUT_TABLES[job_fn],
            options.pop("files_per_batch"),
        )
        result_df = job_fn(stream_df, **options)
    else:
        result_df = job_fn(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(40, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    cores = args.pop("local")
    run(create_local_session(cores) if cores else create_cluster_session(), **args)
