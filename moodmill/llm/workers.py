"""Batching and caching utilities that keep Python workers fast and their memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
MAX_CACHE_ENTRIES = 400_000


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the user has already configured a size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each as soon as its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def evict_newest(cache: dict, capacity: int) -> None:
    """Shrink a full cache to half capacity. Keep the oldest entries, since frequent words tend to appear first."""
    if len(cache) >= capacity:
        for _ in range(len(cache) - capacity // 2):
            cache.popitem()


class BoundedCache(dict):
    """A size-limited cache that computes missing values on lookup. Keys longer than ``LONGEST_KEY`` are not cached."""

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int = MAX_CACHE_ENTRIES):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            evict_newest(self, self._capacity)
            self[key] = value
        return value


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The arguments must be plain data whose size does not grow with the corpus, such as a vocabulary.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
