"""Repeated byte strings, found with a logarithmic family of sparse suffix arrays.

A suffix array over every byte of a corpus would be many times its size. These arrays hold only
the suffixes that start at content-chosen anchors, about one in eighty bytes; equal long strings
always choose equal anchors, so no long match is missed. Each new batch of documents gets
its own array, each shard of it sorted by anchor. Arrays of equal level are merged into one of the
next level, so that ``n`` batches leave about ``log2(n)`` arrays and each entry is rewritten as
rarely. Fingerprints are counted over all arrays to mark the entries whose strings occur again.

Levels are Parquet folders under the index's folder; ``levels`` is the list to keep between runs.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from puckline.llm.repeats import (Symbols, covered, mark_repeats, repeated_places, text_runs,
                                  unpacked, with_places)
from puckline.session import run_dir

OUT_SCHEMA = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "kept binary")


class SuffixIndex:
    """The family of sparse suffix arrays for matches of ``length`` bytes or more."""

    def __init__(self, spark: SparkSession, folder: str, length: int = 200, gram: int = 48,
                 levels: list[tuple[int, str]] | None = None):
        self.spark, self.folder = spark, folder
        self.symbols = Symbols(words=False, window=length, gram=gram)
        self.levels = list(levels or [])

    def add(self, docs: DataFrame) -> None:
        """Index a batch, then merge arrays for as long as two have the same level."""
        self._write(0, text_runs(docs, self.symbols))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (level, one), (_, other) = self.levels.pop(), self.levels.pop()
            both = self.spark.read.parquet(one).unionByName(self.spark.read.parquet(other))
            self._write(level + 1, both.repartitionByRange("anchor", "hull"))

    def _write(self, level: int, entries: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-{uuid4().hex[:12]}"
        entries.sortWithinPartitions("anchor", "hull").write.parquet(path)
        self.levels.append((level, path))

    def matches(self) -> DataFrame:
        """The entries of all levels whose strings may occur again, in any level."""
        arrays = [self.spark.read.parquet(path) for _, path in self.levels]
        return mark_repeats(reduce(DataFrame.unionByName, arrays))


def remove_repeated_bytes(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove every byte covered by an indexed string that occurs more than once.

    ``docs`` holds the indexed documents (``doc_id``, ``text``); other columns are ignored. All
    copies are removed, the first included, and overlapping strings count. Returns one row per
    document: sizes, the number of removed spans, the remaining bytes and their SHA-256. A NULL
    or empty text stays empty.
    """
    window = index.symbols.window

    def strip(batches):
        for rows in batches:
            for ids, batch, places in unpacked(rows):
                out = []
                for i, doc_id in enumerate(ids):
                    text = batch.data[batch.offsets[i]:batch.offsets[i + 1]]
                    start, end = covered(places[i], window)
                    kept = _without(text, start, end)
                    out.append((doc_id, len(text), len(text) - len(kept), len(start),
                                hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    places = repeated_places(docs, index.matches(), index.symbols)
    return with_places(docs, places, "left").mapInArrow(strip, OUT_SCHEMA)


def _without(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    if not len(start):
        return text.tobytes()
    edges = [0, *np.ravel(np.column_stack([start, end])).tolist(), len(text)]
    return b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))


def remove_long_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Index ``docs`` as the first batch of a new family and remove what repeats in it."""
    spark = docs.sparkSession
    index = SuffixIndex(spark, run_dir(spark, "suffix-index"), length)
    index.add(docs)
    return remove_repeated_bytes(docs, index)
