"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide import plans
from tagtide.operators.recommendations import get_tag_recommendations
from tagtide.plans.history import articles_at
from tagtide.session import build_session
from tagtide.sources.report import read_report
from tagtide.streaming.jobs import TRIGGER_INTERVAL

Job = Callable[..., DataFrame]

# Maps each job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "folder": ("--input", {"required": True, "help": "folder of the input tables"}),
    "output": ("--output", {"help": "folder for what the job stores"}),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "YYYY-MM-DD; default: the latest"},
    ),
    "strict": ("--strict", {"action": "store_true", "help": "fail on broken input"}),
    "every": (
        "--every",
        {"nargs": "?", "const": TRIGGER_INTERVAL, "help": "keep running (10 seconds)"},
    ),
    "tags": ("--tags", {"nargs": "+", "help": "the technologies to start from"}),
    "passes": (
        "--passes",
        {"type": int, "help": "passes over the counts of tag pairs"},
    ),
    "at": (
        "--at",
        {"type": datetime.fromisoformat, "required": True, "help": "ISO time, UTC"},
    ),
    "history": (
        "--history",
        {"required": True, "help": "output folder of the history job"},
    ),
    "report": ("--report", {"required": True, "help": "path of the report document"}),
    "tag": ("--tag", {"required": True, "help": "the technology to look up"}),
}


def look_up(spark: SparkSession, report: str, tag: str) -> DataFrame:
    """Show the recommendations for one tag from a saved report."""
    return get_tag_recommendations(read_report(spark, report).recommend, tag)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the trend jobs."""
    jobs = [*(getattr(plans, name) for name in plans.__all__), look_up, articles_at]
    run_job_cli(jobs, "tagtide", "Technology trends on Spark.", argv)


def run_job_cli(
    jobs: Sequence[Job],
    program: str,
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job selected by the command-line arguments, then show or save its result."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    _add_commands(parser, jobs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result_df = job(
        SparkSession.getActiveSession() or build_session(spark_conf), **options
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(n_rows, truncate=80)


def _add_commands(parser: argparse.ArgumentParser, jobs: Sequence[Job]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            flag, settings = _OPTIONS[parameter]
            subparser.add_argument(
                flag, dest=parameter, default=argparse.SUPPRESS, **settings
            )
        subparser.add_argument(
            "--conf", action="append", default=[], help="Spark's KEY=VALUE"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print otherwise"
        )
