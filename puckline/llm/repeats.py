"""Windows of a fixed length that occur more than once in a corpus, whole and exact.

Every text is a sequence of symbols: its bytes, or its words. A window repeats when the same
symbols also start anywhere else, in the same text or another one. All windows of a corpus are
too many to exchange, so neighbouring windows travel as runs (see ``fingerprints.window_runs``):

1. runs whose anchor occurs once hold no repeat and end here;
2. runs whose whole hull occurs again repeat entirely;
3. only runs at the edge of a repeat are left. Their symbols are fetched and their windows are
   compared one by one, run beside run with the same anchor. A passage in very many texts has more
   such runs than one task can hold; fingerprints of their windows are counted instead.

Texts are exchanged compressed. A run refers to its text by a hash of the id and the whole text, so
repeated and missing ids do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm.fingerprints import (SLICE_BYTES, Batch, Stretches, Runs, batch_bytes, byte_values,
                                       merge_ranges, text_slices, window_runs, word_spans,
                                       word_values)
from puckline.session import run_dir

# A place packs a run's start and, in its low bits, its number of windows.
_COUNT_BITS = 12
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# So many runs with one anchor are compared in one task at most; the windows of more are counted.
MOST_COMPARED = 20_000

RUN_SCHEMA = "anchor long, hull long, text_id long, place long"
EDGE_SCHEMA = "anchor long, text_id long, place long, symbols binary"


@dataclass(frozen=True)
class Symbols:
    """What a window counts: ``window`` bytes or words, anchored by ``gram`` of them."""

    words: bool
    window: int
    gram: int

    def __post_init__(self):
        if self.window - self.gram + 1 >= 1 << _COUNT_BITS:
            raise ValueError(f"windows of {self.window} are too long to be counted")

    def cut(self, batch: Batch) -> tuple[Callable, np.ndarray]:
        """Symbol values of a range of the batch, and the symbol range of each text."""
        if not self.words:
            return lambda low, high: byte_values(batch.data[low:high]), batch.offsets
        starts, ends, offsets = word_spans(batch, WORD_BYTES)
        values = word_values(batch.data, starts, ends)
        return lambda low, high: values[low:high], offsets

    def runs(self, batch: Batch) -> Iterator[Runs]:
        return window_runs(*self.cut(batch), self.window, self.gram)


def text_id():
    """A key of a row's id and whole text together, so that texts which share an id stay apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("binary")).alias("text_id")


def pack_places(start, count) -> np.ndarray:
    return (start << _COUNT_BITS) | count


def unpack_places(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and window counts of places."""
    return place >> _COUNT_BITS, place & ((1 << _COUNT_BITS) - 1)


def text_runs(docs: DataFrame, symbols: Symbols) -> DataFrame:
    """All runs of all texts; NULL texts have none."""

    def cut(batches):
        for rows in batches:
            for part, batch in text_slices(rows.column(1)):
                ids = rows.column(0)[part]
                for run in symbols.runs(batch):
                    place = pack_places(run.start, run.count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(run.anchor.view(np.int64)), pa.array(run.hull.view(np.int64)),
                         ids.take(pa.array(run.text)), pa.array(place)],
                        ["anchor", "hull", "text_id", "place"])

    return docs.select(text_id(), F.col("text").cast("binary")).mapInArrow(cut, RUN_SCHEMA)


def mark_repeats(runs: DataFrame) -> DataFrame:
    """The runs that may hold repeats, with ``state``, what their fingerprints alone tell.

    1: some windows may repeat. 2: all repeat. 3: all repeat, and the run stands for its equals
    when runs in state 1 with the same anchor are compared. ``crowded`` tells that more than
    ``MOST_COMPARED`` runs would meet in that comparison.

    ``runs`` is read twice, so it should be a stored table. Fingerprints are counted before they
    are exchanged, and the counts are joined back, which splits over tasks: a passage that fills
    a third of the corpus does not gather in one of them.
    """
    hulls = runs.groupBy("anchor", "hull").agg(
        F.count("*").alias("equals"), F.min(F.struct("text_id", "place")).alias("first"))
    anchors = hulls.groupBy(F.col("anchor").alias("a")).agg(
        F.sum("equals").alias("total"), F.min("equals").alias("fewest"),
        F.count("*").alias("compared")).filter("total > 1")
    known = (hulls.join(anchors, F.col("anchor") == F.col("a"))
             .select(F.col("anchor").alias("a"), F.col("hull").alias("h"), "equals", "first",
                     (F.col("fewest") == 1).alias("edges"),
                     (F.col("compared") > MOST_COMPARED).alias("crowded")))
    stands = F.col("edges") & F.struct("text_id", "place").eqNullSafe(F.col("first"))
    return (runs.join(known, (F.col("anchor") == F.col("a")) & (F.col("hull") == F.col("h")))
            .select("anchor", "text_id", "place",
                    F.when(F.col("equals") == 1, 1).when(stands, 3).otherwise(2)
                    .cast("byte").alias("state"), "crowded"))


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id`` and the text as a Zstandard frame, for exchanges; NULL stays NULL."""

    def pack(batches):
        press = zstandard.ZstdCompressor(level=3)
        for rows in batches:
            packed = [None if t is None else press.compress(t) for t in rows.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(packed, pa.binary())],
                ["doc_id", "text_id", "packed"])

    return (docs.select(F.col("doc_id").cast("long"), text_id(), F.col("text").cast("binary"))
            .mapInArrow(pack, "doc_id long, text_id long, packed binary"))


def with_places(docs: DataFrame, places: DataFrame, how: str, name: str = "doc_id") -> DataFrame:
    """Join the packed texts, named by ``doc_id`` or ``text_id``, with the places found in them.

    Rows equal in id and text have the same places, which are collected once.
    """
    lists = places.groupBy("text_id").agg(F.collect_set("place").alias("places"))
    return packed_texts(docs).join(lists, "text_id", how).select(name, "packed", "places")


def unpacked(rows: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[tuple[list, Batch, list]]:
    """Ids, texts and place arrays of a batch, a few megabytes of text at a time."""
    press = zstandard.ZstdDecompressor()
    ids, texts, places, size = [], [], [], 0
    for i in range(len(rows)):
        packed = rows.column(1)[i].as_py()
        texts.append(b"" if packed is None else press.decompress(packed))
        ids.append(rows.column(0)[i].as_py())
        found = rows.column(2)[i].values
        places.append(np.zeros(0, np.int64) if found is None else found.to_numpy())
        size += len(texts[-1])
        if size >= limit or i == len(rows) - 1:
            yield ids, batch_bytes(pa.array(texts, pa.large_binary())), places
            ids, texts, places, size = [], [], [], 0


def edge_symbols(docs: DataFrame, edges: DataFrame, symbols: Symbols) -> DataFrame:
    """The edge runs with their anchors and all symbols that their windows cover."""

    def fetch(batches):
        for rows in batches:
            for ids, batch, places in unpacked(rows):
                values, offsets = symbols.cut(batch)
                out = {"anchor": [], "text_id": [], "place": [], "symbols": []}
                for i, wanted in enumerate(places):
                    start, count = unpack_places(wanted)
                    for s, n in zip(start.tolist(), count.tolist()):
                        low = int(offsets[i]) + s
                        high = low + n + symbols.window - 1
                        out["symbols"].append(values(low, high).tobytes() if symbols.words
                                              else batch.data[low:high].tobytes())
                        out["text_id"].append(ids[i])
                        out["place"].append(pack_places(s, n))
                if out["place"]:
                    out["anchor"] = _anchors_of(out["symbols"], symbols)
                    yield pa.RecordBatch.from_pydict(out, pa.schema(
                        [("anchor", pa.int64()), ("text_id", pa.int64()), ("place", pa.int64()),
                         ("symbols", pa.binary())]))

    return with_places(docs, edges, "inner", "text_id").mapInArrow(fetch, EDGE_SCHEMA)


def edge_repeats(docs: DataFrame, edges: DataFrame, symbols: Symbols) -> DataFrame:
    """Compare the windows of edge runs one by one; returns ``text_id`` and ``place`` of repeats."""

    def compare(batches):
        for group in _whole_groups(batches):
            yield _repeats_within(group, symbols)

    return (edge_symbols(docs, edges, symbols).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "text_id long, place long"))


def crowded_repeats(docs: DataFrame, edges: DataFrame, symbols: Symbols) -> DataFrame:
    """What ``edge_repeats`` returns, for anchors with too many runs to compare in one task.

    Every window leaves with its fingerprint. Fingerprints are counted before they are exchanged
    and joined back, so neither a frequent anchor nor a frequent window gathers in one task.
    """

    def spread(batches):
        for rows in batches:
            place = rows.column(2).to_numpy()
            run, inner, marks = _windows(place, rows.column(3).to_pylist(), symbols)
            single = pack_places(unpack_places(place)[0][run] + inner, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks.view(np.int64)), rows.column(1).take(pa.array(run)),
                 pa.array(single)], ["mark", "text_id", "place"])

    path = run_dir(docs.sparkSession, "windows")
    edge_symbols(docs, edges, symbols).mapInArrow(
        spread, "mark long, text_id long, place long").write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    again = windows.groupBy(F.col("mark").alias("m")).count().filter("count > 1")
    return windows.join(again, F.col("mark") == F.col("m")).select("text_id", "place")


def _symbol_values(pieces: list[bytes], symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    width = 8 if symbols.words else 1
    joined = b"".join(pieces)
    values = np.frombuffer(joined, np.uint64) if symbols.words \
        else byte_values(np.frombuffer(joined, np.uint8))
    return values, np.concatenate([[0], np.cumsum([len(p) // width for p in pieces])])


def _anchors_of(pieces: list[bytes], symbols: Symbols) -> np.ndarray:
    """The shared anchor of each run, found again from its symbols."""
    values, offsets = _symbol_values(pieces, symbols)
    anchors = np.zeros(len(pieces), np.int64)
    for run in window_runs(lambda a, b: values[a:b], offsets, symbols.window, symbols.gram):
        anchors[run.text] = run.anchor.view(np.int64)
    return anchors


def _whole_groups(batches, rows_at_once: int = 20_000) -> Iterator[pa.Table]:
    """Cut a stream sorted by its first column into tables that never split a group."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        if size >= rows_at_once:
            keys = batch.column(0).to_numpy()
            new = np.flatnonzero(keys != kept[-1].column(0)[-1].as_py())
            if len(new):
                yield pa.Table.from_batches([*kept, batch.slice(0, int(new[0]))])
                kept, size, batch = [], 0, batch.slice(int(new[0]))
        kept.append(batch)
        size += len(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _windows(place: np.ndarray, pieces: list[bytes], symbols: Symbols) -> tuple[np.ndarray, ...]:
    """Run, number in the run and fingerprint of every window of the runs."""
    counts = unpack_places(place)[1]
    values, offsets = _symbol_values(pieces, symbols)
    run = np.repeat(np.arange(len(place)), counts)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[run] + inner
    return run, inner, Stretches(values).of(at, at + symbols.window)


def _repeats_within(rows: pa.Table, symbols: Symbols) -> pa.RecordBatch:
    place = rows.column("place").to_numpy()
    starts = unpack_places(place)[0]
    run, inner, marks = _windows(place, rows.column("symbols").to_pylist(), symbols)
    order = np.argsort(marks, kind="stable")
    same = marks[order][1:] == marks[order][:-1]
    repeated = np.zeros(len(marks), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    # Neighbouring repeated windows of a run leave as one place.
    before = np.r_[False, repeated[:-1] & (run[1:] == run[:-1])] if len(run) else repeated
    after = np.r_[repeated[1:] & (run[1:] == run[:-1]), False] if len(run) else repeated
    first, last = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
    owner = run[first]
    found = pack_places(starts[owner] + inner[first], last - first + 1)
    ids = rows.column("text_id").combine_chunks().take(pa.array(owner))
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    return pa.RecordBatch.from_arrays([ids, pa.array(found)], ["text_id", "place"])


def repeated_places(docs: DataFrame, marked: DataFrame, symbols: Symbols) -> DataFrame:
    """Every place of repeated windows, from runs marked by ``mark_repeats``.

    The marked runs are stored, since both the whole repeats and the edges read them.
    """
    path = run_dir(docs.sparkSession, "repeats")
    marked.select("text_id", "place", "state", "crowded").write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    whole = marked.filter("state >= 2").select("text_id", "place")
    edges = marked.filter("state in (1, 3)")
    places = whole.unionByName(edge_repeats(
        docs, edges.filter("not crowded").select("text_id", "place"), symbols))
    crowded = edges.filter("crowded").select("text_id", "place")
    if crowded.isEmpty():
        return places
    return places.unionByName(crowded_repeats(docs, crowded, symbols))


def covered(place: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol ranges that the repeated windows of one text cover."""
    start, count = unpack_places(place)
    return merge_ranges(start, start + count + window - 1)
