"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if a job failed or found no input, and 2 for invalid arguments.
Arguments are validated before Spark starts.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from candlelake.cli.commands import JobFailed
from candlelake.cli.options import parse

log = logging.getLogger("candlelake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, reusing the active Spark session if any, and return its exit code."""
    settings = parse(argv)
    try:
        settings.command(settings)
    except (FileNotFoundError, JobFailed) as error:
        log.error("%s", error)
        return 1
    return 0


def run() -> None:
    """Configure logging, run ``main`` and stop the Spark session on exit."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        sys.exit(main())
    finally:
        if spark := SparkSession.getActiveSession():
            spark.stop()
