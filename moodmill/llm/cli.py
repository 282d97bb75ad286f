"""The command line of the corpus operators."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from moodmill.functions.draws import DEFAULT_SEED
from moodmill.llm import commands, quality, secret_scan, toxicity
from moodmill.llm.minhash import Resemblance
from moodmill.llm.queries import MIN_COSINE
from moodmill.runtime import build_session
from moodmill.sources import folders

SHARED_ARGUMENTS = {
    "--input": {"required": True, "help": "Parquet table to read"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--labels": {
        "required": True,
        "help": "Parquet table of doc_id and 0 or 1 in quality or toxic",
    },
    "--max-examples": {
        "type": int,
        "help": "most labelled rows to fit on (default: %(default)s)",
    },
    "--model": {
        "help": "folder that a fit command wrote (default: the built-in model)"
    },
    "--path-column": {"help": "column that says where a text came from"},
    "--seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of the hashes"},
    "--vocabulary": {"required": True, "help": "JSON file of a byte-level tokenizer"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. It fails before any work if its output exists."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"moodmill.llm {args.command}"
    )
    try:
        folders.require_absent(spark, args.output)
        args.run(spark, spark.read.parquet(args.input), args)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"moodmill.llm {args.command}: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """One command per function of ``commands``, described by its docstring."""
    parser = argparse.ArgumentParser(
        "moodmill.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable, *shared: str, **defaults) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for name in ("--input", "--output", *shared):
            added.add_argument(name, **SHARED_ARGUMENTS[name])
        added.set_defaults(run=run, **defaults)
        return added

    command(
        commands.fit_quality,
        "--labels",
        "--max-examples",
        max_examples=quality.MAX_EXAMPLES,
    )
    command(commands.filter_quality, "--model")
    command(
        commands.fit_toxicity,
        "--labels",
        "--max-examples",
        max_examples=toxicity.MAX_EXAMPLES,
    )
    command(commands.toxicity, "--model")
    command(commands.list_candidates, "--path-column")
    command(
        commands.fit_secrets, "--max-examples", max_examples=secret_scan.MAX_FINDINGS
    )
    command(commands.redact, "--model", "--path-column")

    add = command(commands.pseudonymise).add_argument
    add("--key-file", required=True, help="local file that holds the key")
    add(
        "--restore", action="store_true", help="turn pseudonyms back into the originals"
    )

    add = command(commands.deduplicate).add_argument
    add(
        "--shingle-words",
        type=int,
        default=Resemblance.shingle_words,
        help="words per shingle (default: %(default)s)",
    )
    add(
        "--percent",
        type=int,
        default=Resemblance.percent,
        help="least Jaccard similarity (default: %(default)s)",
    )

    add = command(commands.group_vectors).add_argument
    add(
        "--min-cosine",
        type=float,
        default=MIN_COSINE,
        help="least cosine of a link (default: %(default)s)",
    )

    add = command(commands.mix, "--seed").add_argument
    add(
        "--weight",
        type=_source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
        help="may be repeated",
    )
    add(
        "--default-weight",
        type=float,
        default=1.0,
        help="weight of every other source (default: %(default)s)",
    )
    add(
        "--budget",
        type=float,
        default=1.0,
        help="words to take, as a multiple of all words (default: %(default)s)",
    )
    add(
        "--max-epochs",
        type=int,
        default=1,
        help="how often a document may be taken (default: %(default)s)",
    )

    command(commands.shard, "--seed").add_argument(
        "--shards", type=int, required=True, help="number of shards"
    )
    command(commands.encode, "--vocabulary")
    command(commands.decode, "--vocabulary")
    add = command(commands.write_tokens, "--vocabulary").add_argument
    add("--end-id", type=int, required=True, help="token id that ends each document")
    return parser


def _source_weight(text: str) -> tuple[str, float]:
    source, equals, weight = text.rpartition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form SOURCE=WEIGHT")
    return source, float(weight)
