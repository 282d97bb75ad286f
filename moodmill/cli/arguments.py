"""The arguments of each command."""

import argparse
import sys
from collections.abc import Callable
from typing import NoReturn

from moodmill.cli import commands
from moodmill.functions.draws import DEFAULT_SEED
from moodmill.jobs.live import FINAL_FILE_BYTES
from moodmill.learning.embeddings import SkipGram
from moodmill.learning.tuning import AUC, METRICS
from moodmill.models.classifiers import LOGREG, MODEL_NAMES
from moodmill.models.word_vectors import MIN_COUNT, VECTOR_SIZE
from moodmill.operators.sampling import SAMPLE_SIZE
from moodmill.operators.splitting import FOLDS
from moodmill.plans.catalog import discover_queries
from moodmill.plans.features import NEIGHBOURS
from moodmill.sources.model_store import WORD_VECTORS
from moodmill.streaming.runner import parse_duration


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: error: {message}\n")


class _ModelNames(argparse.Action):
    """Any of the model names, each once; all of them if none is given."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if unknown := [name for name in values if name not in MODEL_NAMES]:
            parser.error(
                f"unknown model {unknown[0]!r} (choose from {', '.join(MODEL_NAMES)})"
            )
        setattr(namespace, self.dest, list(dict.fromkeys(values or MODEL_NAMES)))


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host or not port.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form HOST:PORT")
    return host, int(port)


def _count(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


SHARED_ARGUMENTS = {
    "names": {
        "nargs": "*",
        "action": _ModelNames,
        "help": f"any of {', '.join(MODEL_NAMES)} (default: all)",
    },
    "--models": {"required": True, "help": "folder of saved models"},
    "--stop-words": {
        "help": "text file with one stop word per line (default: Spark's English list)"
    },
    "--train": {"required": True, "help": "CSV file or folder of the train set"},
    "--test": {"required": True, "help": "CSV file or folder of the test set"},
    "labelled": {
        "nargs": "+",
        "type": _assignment,
        "metavar": "MODEL=PATH",
        "help": "hand-labelled CSV",
    },
    "--vector-size": {
        "type": _count,
        "default": VECTOR_SIZE,
        "help": "of new word vectors (default: %(default)s)",
    },
    "--min-count": {
        "type": _count,
        "default": MIN_COUNT,
        "help": "for a word to get a vector (default: %(default)s)",
    },
    "--passes": {
        "type": _count,
        "default": SkipGram.passes,
        "help": "to learn word vectors in (default: %(default)s)",
    },
    "--partitions": {
        "type": _count,
        "help": "tasks that learn word vectors side by side (default: one per core)",
    },
    "--logs": {"required": True, "help": "folder with one prediction log per model"},
    "--final": {"required": True, "help": "folder for the compacted logs"},
    "--output": {"required": True, "help": "folder for the result"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the random draws (default: %(default)s)",
    },
    "--data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--duration": {
        "type": parse_duration,
        "default": "2 minutes",
        "help": "default: %(default)s",
    },
    "--batch-interval": {
        "type": parse_duration,
        "default": "60 seconds",
        "help": "default: %(default)s",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "work off what is waiting, then stop",
    },
}
SCHEDULE_ARGUMENTS = ("--duration", "--batch-interval", "--catch-up")
LEARNING_ARGUMENTS = (
    "--models",
    "--stop-words",
    "--vector-size",
    "--min-count",
    "--passes",
    "--partitions",
)
TRAINING_ARGUMENTS = ("--train", *LEARNING_ARGUMENTS)
OPTIONAL_OUTPUT_HELP = (
    "folder for the whole result as Parquet (default: print its first rows)"
)

AddCommand = Callable[..., argparse.ArgumentParser]


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = _Parser(
        prog="moodmill", description="Sentiment classification of short texts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *shared: str) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for argument in shared:
            added.add_argument(argument, **SHARED_ARGUMENTS[argument])
        return added

    for add in (
        _add_training_commands,
        _add_scoring_commands,
        _add_log_commands,
        _add_other_commands,
    ):
        add(command)
    return parser


def _add_training_commands(command: AddCommand) -> None:
    merge = command(commands.merge, "--output", "--seed")
    merge.add_argument(
        "--tweets", required=True, help="Latin-1 CSV file or folder of labelled tweets"
    )
    merge.add_argument(
        "--reviews",
        required=True,
        help="folder with {train,test}/{neg,pos}/ of one-review files",
    )
    merge.add_argument(
        "--sentences", required=True, nargs="+", type=_assignment, metavar="SITE=PATH"
    )

    command(commands.train, "names", *TRAINING_ARGUMENTS, "--test")

    tune = command(commands.tune, *TRAINING_ARGUMENTS)
    tune.add_argument("name", choices=MODEL_NAMES, help="the classifier to tune")
    tune.add_argument(
        "--folds", type=_count, default=FOLDS, help="default: %(default)s"
    )
    tune.add_argument(
        "--metric", choices=METRICS, default=AUC, help="default: %(default)s"
    )
    tune.add_argument(
        "--holdout-scores", metavar="PATH", help="folder to keep all held-out scores in"
    )

    command(commands.select, "names", *TRAINING_ARGUMENTS, "--test")
    command(commands.findings, "--models").add_argument(
        "name", choices=MODEL_NAMES, help="the tuned classifier"
    )

    retrain = command(commands.retrain, "labelled", *LEARNING_ARGUMENTS)
    retrain.add_argument(
        "--sets", required=True, help="folder with the train and test sets"
    )
    retrain.add_argument(
        "--output", required=True, help="folder for the enlarged train set"
    )

    nearest = command(commands.nearest, "--models")
    nearest.add_argument("words", nargs="+", help="the words to look up")
    nearest.add_argument(
        "--count",
        type=_count,
        default=NEIGHBOURS,
        help="neighbours per word (default: %(default)s)",
    )

    command(commands.export, "names", "--models", "--output")


def _add_scoring_commands(command: AddCommand) -> None:
    score = command(commands.score, "names", "--models", "--output")
    score.add_argument("--input", required=True, help="Parquet table to score")
    score.add_argument(
        "--text-column",
        default="text",
        help="its column of raw texts (default: %(default)s)",
    )

    stream = command(commands.stream, "names", "--logs", "--final", *SCHEDULE_ARGUMENTS)
    stream.add_argument(
        "--file-bytes",
        type=_count,
        default=FINAL_FILE_BYTES,
        help="size of the compacted files (default: %(default)s)",
    )
    models = stream.add_mutually_exclusive_group(required=True)
    models.add_argument("--models", help="folder of saved models")
    models.add_argument(
        "--releases", help="folder of model releases; each batch uses the newest"
    )
    feed = stream.add_mutually_exclusive_group(required=True)
    feed.add_argument(
        "--socket",
        type=_address,
        metavar="HOST:PORT",
        help="read one post per line from a socket",
    )
    feed.add_argument(
        "--source",
        help="read the value column of a Spark streaming source, such as text or kafka",
    )
    stream.add_argument(
        "--option",
        action="append",
        default=[],
        type=_assignment,
        help="KEY=VALUE for the source",
    )

    monitor = command(
        commands.monitor, "--data", "--models", "--output", *SCHEDULE_ARGUMENTS
    )
    monitor.add_argument(
        "kind",
        choices=commands.MONITORS,
        help="what to count in the table stream_lines",
    )
    monitor.add_argument(
        "--model", choices=MODEL_NAMES, default=LOGREG, help="default: %(default)s"
    )

    release = command(commands.release, "names", "--models")
    release.add_argument("--releases", required=True, help="folder of model releases")


def _add_log_commands(command: AddCommand) -> None:
    compact = command(commands.compact, "names", "--logs", "--final")
    compact.add_argument(
        "--file-bytes",
        type=_count,
        help="size of the files, for large logs (default: one file)",
    )

    archive = command(commands.archive, "names", "--logs")
    archive.add_argument("--store", required=True, help="folder of the daily store")
    archive.add_argument(
        "--day",
        action="append",
        metavar="YYYY-MM-DD",
        help="a UTC day to merge (default: all)",
    )

    report = command(commands.report, "--logs")
    report.add_argument("kind", choices=commands.LOG_REPORTS)
    report.add_argument("names", **SHARED_ARGUMENTS["names"])
    report.add_argument("--output", help=OPTIONAL_OUTPUT_HELP)

    sample = command(commands.sample, "names", "--logs", "--output", "--seed")
    sample.add_argument(
        "--size",
        type=_count,
        default=SAMPLE_SIZE,
        help="rows per model (default: %(default)s)",
    )

    command(commands.evaluate, "labelled")


def _add_other_commands(command: AddCommand) -> None:
    queries = command(commands.query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in discover_queries().items():
        query = queries.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        query.add_argument("--data", **SHARED_ARGUMENTS["--data"])
        query.add_argument("--output", help=OPTIONAL_OUTPUT_HELP)

    adopt = command(commands.adopt, "--models", "--stop-words")
    kinds = ", ".join([WORD_VECTORS, *MODEL_NAMES])
    adopt.add_argument(
        "saved",
        nargs="+",
        type=_assignment,
        metavar="NAME=PATH",
        help=f"NAME is one of {kinds}",
    )

    adopt_logs = command(commands.adopt_logs, "--logs")
    adopt_logs.add_argument(
        "older", nargs="+", type=_assignment, metavar="MODEL=PATH", help="an older log"
    )
