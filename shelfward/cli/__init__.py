"""The command line: one subcommand per job. The exit status is 0 only if all of the job succeeded."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException

from shelfward.cli.options import build_parser
from shelfward.cli.session import command_line_session
from shelfward.errors import ShelfwardError

log = logging.getLogger("shelfward")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name, and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=options.log_file
    )
    log.setLevel(logging.INFO)
    try:
        return options.command(command_line_session(), options) or 0
    except (ShelfwardError, PySparkException) as error:
        log.error("%s", error)
        return 1
