"""Distribute benchmark items to the tasks that scan documents for contamination.

A small benchmark is serialized with the tasks. A large one is written to shared storage with each item's n-gram
hashes, and a task loads only the items that share a hash with its batch of texts. This prefilter has no false
negatives, and a false positive only adds a few automaton states, so both strategies give the same results.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cofollow.llm.tasks import resolve_filesystem, apply_scalar_udf, to_utf8_bytes
from cofollow.scaling.scratch import materialize_with_metrics, new_scratch_path

WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_GROUP_BYTES = 2**23

# (item_id, text)
BenchmarkItem = tuple[str | None, bytes]


@dataclass(frozen=True)
class ContaminationThresholds:
    """A shared word sequence counts as contamination once it reaches ``length`` words or ``coverage`` of the item."""

    length: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.length < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "length must be at least 1, and coverage above 0 and at most 1"
            )

    def window(self, n_item_words: int) -> int:
        """Return the minimum n-gram size that counts as contamination for an item of the given word count."""
        return max(
            1, min(self.length, math.ceil(round(self.coverage * n_item_words, 9)))
        )


def words_of(text: bytes) -> list[bytes]:
    """Tokenize text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class InMemoryBenchmark:
    """A benchmark small enough to fit in a single automaton."""

    items: tuple[BenchmarkItem, ...]

    def shards_for(self, texts: list[bytes]) -> Iterator[tuple[BenchmarkItem, ...]]:
        """Yield all items as a single shard, regardless of ``texts``."""
        yield self.items


@dataclass(frozen=True)
class ParquetBenchmark:
    """A benchmark stored as Parquet files of ``item_id, text, hashes``, partitioned by n-gram window size."""

    files: dict[int, list[str]]
    shard_bytes: int

    def shards_for(self, texts: list[bytes]) -> Iterator[tuple[BenchmarkItem, ...]]:
        """Yield the items that may occur in ``texts``, in one or more shards of about ``shard_bytes``."""
        shard, n_bytes = [], 0
        for item in self._suspects(texts):
            if n_bytes >= self.shard_bytes:
                yield tuple(shard)
                shard, n_bytes = [], 0
            shard.append(item)
            n_bytes += len(item[1])
        yield tuple(shard)

    def _suspects(self, texts: list[bytes]) -> Iterator[BenchmarkItem]:
        word_hashes = _hash_words(chain.from_iterable(map(words_of, texts)))
        for window_size, uris in self.files.items():
            if window_size <= len(word_hashes):
                batch_hashes = _hash_windows(word_hashes, window_size)
                batch_hashes.sort()
                for uri in uris:
                    yield from _read_matching_items(batch_hashes, uri)


def prepare_benchmark(
    benchmark: DataFrame, limits: ContaminationThresholds, shard_bytes: int
) -> InMemoryBenchmark | ParquetBenchmark:
    """Collect the ``item_id, text`` rows if they total at most ``shard_bytes``; otherwise write them to Parquet."""
    items, metrics = materialize_with_metrics(
        benchmark.select(
            F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
        ).filter("length(text) > 0"),
        n_bytes="coalesce(sum(length(text) + coalesce(octet_length(item_id), 0)), 0)",
    )
    if metrics["n_bytes"] <= shard_bytes:
        return InMemoryBenchmark(
            tuple((item_id, bytes(text)) for item_id, text in items.collect())
        )

    spark = benchmark.sparkSession
    scratch_path = new_scratch_path(spark, "items")
    signature = apply_scalar_udf(
        partial(_compute_signature, limits),
        F.col("text"),
        "window INT, hashes ARRAY<BIGINT>",
    )
    hashed_items = (
        items.distinct()
        .withColumn("signature", signature)
        .select("item_id", "text", "signature.*")
    )
    writer = hashed_items.hint("rebalance", "window").write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.partitionBy("window").parquet(scratch_path)
    files_by_window = {}
    for uri in (
        spark.read.schema(hashed_items.schema).parquet(scratch_path).inputFiles()
    ):
        window_size = int(uri.split("/")[-2].removeprefix("window="))
        files_by_window.setdefault(window_size, []).append(unquote(uri))
    return ParquetBenchmark(files_by_window, shard_bytes)


def _compute_signature(
    limits: ContaminationThresholds, text: bytes
) -> tuple[int, np.ndarray]:
    word_hashes = _hash_words(words_of(text))
    window_size = limits.window(len(word_hashes))
    return window_size, _hash_windows(word_hashes, window_size)


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - window_size + 1, np.uint64)
    for offset in range(window_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _read_matching_items(batch_hashes: np.ndarray, uri: str) -> Iterator[BenchmarkItem]:
    """Yield the file's items with a hash in the sorted ``batch_hashes``. Text is read only from matching row groups."""
    filesystem, path = resolve_filesystem(uri)
    with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
        for row_group in range(parquet_file.num_row_groups):
            hash_lists = parquet_file.read_row_group(
                row_group, ["hashes"], use_threads=False
            )["hashes"].combine_chunks()
            item_hashes = hash_lists.flatten().to_numpy()
            sorted_hashes = np.sort(item_hashes)
            matched_hashes = sorted_hashes[
                batch_hashes.take(batch_hashes.searchsorted(sorted_hashes), mode="clip")
                == sorted_hashes
            ]
            if len(matched_hashes):
                row_indices = (
                    pc.list_parent_indices(hash_lists)
                    .filter(pc.is_in(item_hashes, pa.array(matched_hashes)))
                    .unique()
                )
                items = parquet_file.read_row_group(
                    row_group, ["item_id", "text"], use_threads=False
                ).take(row_indices)
                yield from zip(*items.to_pydict().values(), strict=True)
