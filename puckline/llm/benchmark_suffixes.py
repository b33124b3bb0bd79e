"""Benchmark passages in training documents, found by suffix search.

Every shard of documents gets a suffix array over its words, ordered to the depth of a window.
Each suffix of the benchmark is binary-searched in it; neighbouring hits join into the longest
verbatim matches, with their places. Suffixes that begin with words that no benchmark suffix
begins with cannot match and are left out of the arrays.

The benchmark is a query set. It is sent to the shards in blocks of bounded size, and documents
pass through one search for each block, without an exchange.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm.fingerprints import (Batch, Stretches, batch_bytes, merge_ranges, text_slices,
                                       word_spans, word_values)

# Words are ASCII letters and digits and anything outside ASCII; A-Z are lower-cased first.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BLOCK_BYTES = 16 << 20
_FIRST_BITS = 22
MATCHES = "array<struct<item: string, start: int, words: int>>"
MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()),
                                 ("words", pa.int32())]))


def lower_words(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """The value of every word and the word range of every text."""
    lower = Batch(LOWER[batch.data], batch.offsets)
    starts, ends, offsets = word_spans(lower, WORD_BYTES)
    return word_values(lower.data, starts, ends), offsets


class Windows(NamedTuple):
    """Benchmark suffixes that must match ``depth`` words or more."""

    depth: int
    keys: np.ndarray
    item: np.ndarray
    start: np.ndarray
    first: np.ndarray


def suffix_keys(values: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of each suffix as one string of bytes that sorts as they do."""
    rows = values[at[:, None] + np.arange(depth)].astype(">u8")
    return np.ascontiguousarray(rows).view(f"S{8 * depth}").ravel()


def _first_words(values: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    few = min(depth, 4)
    return (Stretches(values).of(at, at + few) >> np.uint64(64 - _FIRST_BITS)).astype(np.int64)


def benchmark_windows(texts: list[str | None], window: int) -> list[Windows]:
    """The suffixes to search: all with a full window, and shorter items as a whole."""
    values, offsets = lower_words(batch_bytes(pa.array(texts, pa.large_string())))
    sizes = np.diff(offsets)
    found = []
    for depth in np.unique(np.minimum(sizes, window))[::-1].tolist():
        items = np.flatnonzero(np.minimum(sizes, window) == depth) if depth else []
        if not len(items):
            continue
        counts = sizes[items] - depth + 1
        item = np.repeat(items, counts)
        start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = offsets[item] + start
        first = np.zeros(1 << _FIRST_BITS, bool)
        first[_first_words(values, at, depth)] = True
        found.append(Windows(depth, suffix_keys(values, at, depth), item, start, first))
    return found


def search_shard(values, offsets, windows: list[Windows]) -> tuple[np.ndarray, ...]:
    """Longest matches as arrays (text, item, start word, number of words)."""
    found = []
    for w in windows:
        at = np.arange(max(len(values) - w.depth + 1, 0))
        at = at[w.first[_first_words(values, at, w.depth)]]
        text = np.searchsorted(offsets, at, "right") - 1
        fits = at + w.depth <= offsets[text + 1]
        at, text = at[fits], text[fits]
        if not len(at):
            continue
        keys = suffix_keys(values, at, w.depth)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, w.keys), np.searchsorted(keys, w.keys, "right")
        count = high - low
        query = np.repeat(np.arange(len(low)), count)
        hit = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(query))]
        # Hits that follow each other in both texts are one longer match.
        text, at, item = text[hit], at[hit], w.item[query]
        shift = at - w.start[query]
        order = np.lexsort((at, shift, item, text))
        text, at, item, shift = (x[order] for x in (text, at, item, shift))
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) \
            | (np.diff(at) != 1)
        first = np.flatnonzero(new)
        length = np.diff(np.r_[first, len(at)]) + w.depth - 1
        found.append((text[first], item[first], at[first] - offsets[text[first]], length))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found))


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All verbatim matches of benchmark items in every whole document.

    A match is ``window`` consecutive words of an item or more; an item with fewer words must
    occur whole. Returns ``doc_id``, ``n_words`` and ``matches`` (item, start word, words), for
    every document; a NULL text has no words. ``benchmark`` has ``item_id`` and ``text``; items
    without an id are matched under the name "null".
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("i"),
                             "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(MATCHES).alias("matches"))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("i", "text"), F.lit(blocks)) == block).collect()
        found = _search(found, [r.i for r in own], [r.text for r in own], window)
    return found.drop("text")


def _search(docs: DataFrame, names: list[str], texts: list, window: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((names, benchmark_windows(texts, window)))

    def search(batches):
        names, windows = shared.value
        for rows in batches:
            for part, batch in text_slices(rows.column(1)):
                values, offsets = lower_words(batch)
                matches = rows.column(3)[part].to_pylist()
                for text, item, start, words in zip(
                        *(x.tolist() for x in search_shard(values, offsets, windows))):
                    matches[text].append({"item": names[item], "start": start, "words": words})
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part], rows.column(1)[part], pa.array(np.diff(offsets)),
                     pa.array(matches, MATCH_TYPE)], ["doc_id", "text", "n_words", "matches"])

    return docs.mapInArrow(search, f"doc_id long, text binary, n_words long, matches {MATCHES}")


def summarise_matches(found: DataFrame) -> DataFrame:
    """Words hit, matching items and their digest for every document."""

    def count(batches):
        for rows in batches:
            hits, items, digests = [], [], []
            for matches in rows.column(2).to_pylist():
                start = np.array([m["start"] for m in matches], np.int64)
                low, high = merge_ranges(start, start + np.array([m["words"] for m in matches],
                                                                 np.int64))
                names = sorted({m["item"] for m in matches})
                hits.append(int((high - low).sum()))
                items.append(len(names))
                digests.append(hashlib.sha256(",".join(names).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(hits, pa.int64()),
                 pa.array(items, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])

    return (found.select("doc_id", "n_words", "matches")
            .mapInArrow(count, "doc_id long, n_words long, n_hit long, n_items long, "
                               "items_sha256 string")
            .withColumn("contaminated", F.col("n_hit") > 0))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents that hold a benchmark passage; the others keep all their columns."""
    place = docs.columns.index("text")
    items = benchmark.select("text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        texts = [r.text for r in items.filter(
            F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        docs = _drop_matching(docs, place, texts, window)
    return docs


def _drop_matching(docs: DataFrame, place: int, texts: list, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows(texts, window))

    def clean(batches):
        for rows in batches:
            keep = np.ones(len(rows), bool)
            for part, batch in text_slices(rows.column(place)):
                hit = search_shard(*lower_words(batch), shared.value)[0]
                keep[part.start + hit] = False
            yield rows.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
