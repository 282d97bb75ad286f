"""Near-duplicate document detection and deduplication using a MinHash LSH forest.

1. Compute the MinHash signature of each text's shingle set in one scan. Identical sets share one node.
2. Range-partition and sort the signatures, which spreads even a heavily skewed region over many tasks.
   Neighbours by longest common prefix become candidate pairs.
3. Verify each node's top candidates against the full shingle sets, which connects most groups.
4. Check all remaining unconnected pairs that share a root exactly, so that none is missed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    row_number,
    size,
    xxhash64,
)
from xxhash import xxh3_128_digest

from moodmill.llm.components import connected_components, with_component
from moodmill.llm.crowds import find_remaining_edges
from moodmill.llm.frames import materialise, unique_column_name
from moodmill.llm.minhash import (
    NEIGHBOUR_SCHEMA,
    LshForestSettings,
    MinHasher,
    Resemblance,
    find_prefix_neighbours,
)
from moodmill.llm.workers import set_default_batch_size, utf8_texts

INITIAL_CANDIDATES = 2
SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, roots array<bigint>, paths array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: Resemblance = Resemblance(),
    settings: LshForestSettings = LshForestSettings(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, component_id, kept, text_hash`` per input row.

    Words are compared after ASCII lowercasing. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. Texts are never truncated. A text that is null
    or has no words has no shingles and matches nothing. A row with a null id also matches nothing;
    it has a null component and is kept. Rows with duplicate ids each get an output row, distinguished
    by ``text_hash``, and a match on one of their texts may apply to the others.
    """
    set_default_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    signatures = materialise(_compute_signatures(texts, threshold, settings), "minhash")
    has_fingerprint = col("fingerprint").isNotNull()
    neighbours = materialise(
        _find_candidate_pairs(signatures.filter(has_fingerprint), settings),
        "neighbours",
    )
    components = _find_verified_components(
        neighbours, _build_shingle_sets(texts, neighbours, threshold), threshold
    )

    nodes = signatures.filter(has_fingerprint).groupBy("fingerprint")
    nodes = with_component(
        nodes.agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")),
        components,
    )
    groups = materialise(
        nodes.filter(col("component") < col("last")).select("fingerprint", "component"),
        "groups",
    )
    component = coalesce("component", "doc_id")
    return signatures.join(groups, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: Resemblance = Resemblance(),
    settings: LshForestSettings = LshForestSettings(),
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, deduplicated on id and text."""
    text_hash_col = unique_column_name(docs, "text_hash")
    row_number_col = unique_column_name(docs, "copy")
    dropped = find_near_duplicate_groups(docs, threshold, settings).filter(~col("kept"))
    dropped = materialise(
        dropped.select("doc_id", col("text_hash").alias(text_hash_col)), "dropped"
    )
    unique_docs = (
        docs.withColumn(text_hash_col, _text_hash())
        .withColumn(
            row_number_col,
            row_number().over(
                Window.partitionBy("doc_id", text_hash_col).orderBy(text_hash_col)
            ),
        )
        .filter(col(row_number_col) == 1)
    )
    join_condition = [
        unique_docs[name] == dropped[name] for name in ("doc_id", text_hash_col)
    ]
    return unique_docs.join(dropped, join_condition, "left_anti").drop(
        text_hash_col, row_number_col
    )


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string"))


def _compute_signatures(
    texts: DataFrame, threshold: Resemblance, settings: LshForestSettings
) -> DataFrame:
    """Compute each text's shingle count and signature. Rows with no id or no shingles get a null fingerprint."""
    hasher = MinHasher(settings, threshold)

    def compute_signature(text: bytes, doc_id: int | None) -> tuple:
        shingles = threshold.shingles(text)
        can_match = len(shingles) and doc_id is not None
        return (
            len(shingles),
            xxh3_128_digest(shingles) if can_match else None,
            *hasher.labels(shingles),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = map(
                compute_signature,
                utf8_texts(batch["text"]),
                batch["doc_id"].to_pylist(),
            )
            sizes, fingerprints, roots, paths = zip(*rows)
            shingle_cols = {
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
            }
            lsh_cols = {"roots": roots, "paths": paths}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    **shingle_cols,
                    **lsh_cols,
                }
            )

    return texts.withColumn("text_hash", _text_hash()).mapInArrow(
        process_batches, SIGNATURE_SCHEMA
    )


def _find_candidate_pairs(
    signatures: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Find candidate pairs in the sorted signatures. Trees have distinct roots, so one shuffle sorts them all."""

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_prefix_neighbours(batch, settings.region_size) for batch in batches
        )

    sort_keys = ("root", "path", "node")
    return (
        signatures.groupBy("fingerprint", "roots", "paths")
        .agg(F.min("doc_id").alias("node"))
        .select(inline(arrays_zip("roots", "paths")).alias("root", "path"), "node")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_neighbours, NEIGHBOUR_SCHEMA)
    )


def _build_shingle_sets(
    texts: DataFrame, neighbours: DataFrame, threshold: Resemblance
) -> DataFrame:
    """Return ``node, shingles`` for candidates only, since sets for all documents would be larger than the corpus."""

    @arrow_udf("array<bigint>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [threshold.shingles(text) for text in utf8_texts(batch)],
            pa.list_(pa.int64()),
        )

    candidate_ids = neighbours.select(
        explode(array("node", "partner")).alias("doc_id")
    ).distinct()
    candidates = texts.join(
        candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    ).distinct()
    return materialise(
        candidates.select(
            col("doc_id").alias("node"), compute_shingles("text").alias("shingles")
        ),
        "shingles",
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Resemblance
) -> DataFrame:
    left = col("shingles")
    right = col("partner_shingles")
    sizes = (
        size(shingles).cast("bigint")
        for shingles in (array_intersect(left, right), left, right)
    )
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("partner", "partner_shingles"), "partner"
    )
    return joined.filter(threshold.holds(*sizes)).select("node", "partner")


def _find_verified_components(
    neighbours: DataFrame, shingle_sets: DataFrame, threshold: Resemblance
) -> DataFrame:
    rank_window = Window.partitionBy("node").orderBy(desc("shared_levels"), "partner")
    pairs = (
        neighbours.filter(col("partner").isNotNull())
        .groupBy("node", "partner")
        .agg(
            F.sum("shared_levels").alias("shared_levels"),
            (count("crowded_root") > 0).alias("crowded"),
        )
        .withColumn("nearest", row_number().over(rank_window) <= INITIAL_CANDIDATES)
    )
    pairs = materialise(pairs, "candidates")
    components = connected_components(
        _verify_pairs(pairs.filter("nearest"), shingle_sets, threshold)
    )

    # Each remaining candidate pair outside an oversized root bucket is verified as a bucket of its own.
    endpoints = explode(array("node", "partner"))
    pair_buckets = pairs.filter("NOT nearest AND NOT crowded").select(
        endpoints, xxhash64("node", "partner")
    )
    large_buckets = neighbours.filter(col("partner").isNull()).select(
        "node", "crowded_root"
    )
    new_edges = materialise(
        find_remaining_edges(
            large_buckets.union(pair_buckets), shingle_sets, components, threshold
        ),
        "further-links",
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )
