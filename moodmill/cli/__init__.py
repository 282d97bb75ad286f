"""Command-line interface with one subcommand per job."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodmill.cli.arguments import build_parser
from moodmill.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid arguments, print usage and exit with code 1 before starting Spark."""
    args = build_parser().parse_args(argv)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"moodmill {args.command}"),
            args,
        )
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"moodmill {args.command}: {error}") from error
