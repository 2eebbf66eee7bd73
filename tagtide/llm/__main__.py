"""Command-line entry point for the corpus jobs: ``python -m tagtide.llm JOB --input DATA``."""

from tagtide.cli import run_job_cli
from tagtide.llm.jobs import JOBS

if __name__ == "__main__":
    run_job_cli(JOBS, "tagtide.llm", "Preparing text corpora on Spark.")
