"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = """
    kept component_id component node partner text_hash copy copies size draw quota budget weight target
    score label rule n_words counts scan redacted coded ids n_tokens tie start row place slots""".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few are frequent and most are rare."""
    rng = random.Random(seed)
    syllables = "ta ro mi ke lu sa no vi de po ga fe".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with unique tokens and return the joined text."""
    edit_indices = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed}x{i}" if i in edit_indices else word for i, word in enumerate(words)
    )


LONG_TEXT = " ".join(generate_words(1, 120_000))
PLAIN_TEXT = " ".join(generate_words(2, 60))

# (doc_id, text, source) rows covering nulls in every column, blank texts, a very long text, ties and duplicates.
EDGE_CASE_ROWS = [
    (1, PLAIN_TEXT, "a"),
    (1, PLAIN_TEXT, "a"),
    (2, PLAIN_TEXT, "b"),
    (3, None, "a"),
    (4, None, None),
    (5, "", "b"),
    (6, " \t\r\n\x0b\x0c", None),
    (7, LONG_TEXT, "b"),
    (8, "one", "é"),
    (9, "\x00 \U0001f600 ÀB\u00a0c\u2028d", "a"),
    (-(2**63), " ".join(generate_words(3, 40)), None),
    (2**63 - 1, " ".join(generate_words(4, 40)), "a"),
    (None, " ".join(generate_words(5, 40)), "a"),
    (None, None, None),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of documents from ``(doc_id, text[, source])`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else "a",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle name collisions and dotted column names."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CLASHING_NAMES, "dotted.name"])
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
