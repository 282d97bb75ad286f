"""A Parquet-backed table of running aggregates, updated by upserting micro-batches.

Arbitrarily late rows are still counted, so a watermark could never evict a key. The aggregates are
therefore stored in Parquet rather than streaming state, which lets them grow beyond executor capacity.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from moodmill.sources import folders

REWRITE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class AggregateSpec:
    """Defines an aggregate table's schema, grouping keys, per-column merge functions and derived columns."""

    schema: str
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return df.groupBy(*self.keys).agg(
            *(merge_fn(name).alias(name) for name, merge_fn in self.merges.items())
        )


class _Part(NamedTuple):
    first_batch: int
    last_batch: int
    path: str


class RunningAggregateTable:
    """Stores aggregates under ``root``, in parts named after the range of batch IDs they cover.

    A small table is compacted into a single part on every batch. To avoid rewriting the full history
    of a large table, only its newest parts are compacted, and an older part is included once their
    combined size reaches its own. Each row is thus rewritten a logarithmic number of times, and a read
    merges a logarithmic number of parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        aggregates: AggregateSpec,
        rewrite_bytes: int = REWRITE_BYTES,
    ):
        self.spark = spark
        self.root = root
        self.aggregates = aggregates
        self.rewrite_bytes = rewrite_bytes
        self._published: list[folders.PublishedFolder] = []

    def covers(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed to the table."""
        return any(part.last_batch >= batch_id for part in self._parts())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch's aggregates (one row per key) into the table. Already committed batches are skipped."""
        if self.covers(batch_id):
            return
        parts = self._parts()
        parts_to_compact = self._due_for_rewrite(parts)
        if parts_to_compact:
            df = self.aggregates.merge(df.unionByName(self._scan(parts_to_compact)))
        part_name = f"batches-{parts_to_compact[0].first_batch if parts_to_compact else batch_id}-{batch_id}"
        published = folders.publish(
            self.spark, self.root, part_name, self.aggregates.derive(df).write.parquet
        )
        # Delete parts written by this run one batch after compaction, giving in-flight readers time to finish.
        active_paths = {part.path for part in parts}
        for folder in self._published:
            if folder.path not in active_paths:
                folder.withdraw()
        self._published = [
            folder for folder in self._published if folder.path in active_paths
        ] + [published]

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per key."""
        parts = self._parts()
        df = self._scan(parts)
        return self.aggregates.derive(
            self.aggregates.merge(df) if len(parts) > 1 else df
        )

    def _parts(self) -> list[_Part]:
        """List the parts that have not been superseded by compaction, oldest first."""
        all_parts = [
            _Part(int(match[1]), int(match[2]), f"{self.root}/{match[0]}")
            for match in folders.children(self.spark, self.root, r"batches-(\d+)-(\d+)")
        ]
        active_parts: list[_Part] = []
        for part in sorted(all_parts, key=lambda part: -part.last_batch):
            if not active_parts or part.last_batch < active_parts[0].first_batch:
                active_parts.insert(0, part)
        return active_parts

    def _due_for_rewrite(self, parts: list[_Part]) -> list[_Part]:
        sizes = [folders.size_in_bytes(self.spark, part.path) for part in parts]
        for index, size in enumerate(sizes):
            if size <= self.rewrite_bytes + sum(sizes[index + 1 :]):
                return parts[index:]
        return []

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.aggregates.schema)
        return self.spark.read.schema(self.aggregates.schema).parquet(
            *(part.path for part in parts)
        )
