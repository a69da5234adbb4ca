"""Run a job from the command line: ``python -m dawnchorus JOB --input FOLDER``."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from dawnchorus.jobs import get_all_jobs
from dawnchorus.session import build_session


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add the common CLI options, plus one option per keyword parameter of the job."""
    parser.add_argument(
        "--input", required=True, nargs="+", help="folders to take tables from"
    )
    parser.add_argument("--result", help="a new folder to save the result in")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.removesuffix("_dir").replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, dest=name, action="store_true")
        else:
            arg_type = (
                parameter.annotation if parameter.annotation in (int, float) else str
            )
            parser.add_argument(
                flag,
                dest=name,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, then show the first rows of its result or write it to Parquet."""
    parser = ArgumentParser(
        prog="dawnchorus", description="Spark jobs for bird point counts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    jobs = get_all_jobs()
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )

    options = vars(parser.parse_args(argv))
    name, input_dirs, result_dir = (
        options.pop(key) for key in ("job", "input", "result")
    )
    spark = spark or build_session(f"dawnchorus {name}")
    result_df = jobs[name](
        spark, input_dirs if len(input_dirs) > 1 else input_dirs[0], **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dawnchorus").setLevel(logging.INFO)
    main()
