"""Recurring passages of words, located with Aho-Corasick automata.

Passages are confirmed first: a window of words must start in two places (see ``repeats``). Each
confirmed passage is routed to the documents that can hold it, so an automaton is compiled for
one small shard of documents and holds their passages alone. All documents are then streamed
through their shard's automaton, which reports every occurrence. No document meets a phrase that
cannot be in it, and an automaton's size is bounded by its shard.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from puckline.llm.fingerprints import merge_ranges, word_spans, word_values
from puckline.llm.repeats import (WORD_BYTES, Symbols, covered, mark_repeats, repeated_places,
                                  text_runs, unpacked, with_places)
from puckline.session import run_dir

OUT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
SHARD_BYTES = 1 << 20


def remove_recurring_passages(docs: DataFrame, window: int = 35, gram: int = 12) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start elsewhere.

    Words are runs of anything but ASCII white space, compared unchanged. Reads ``doc_id`` and
    ``text``; returns one row per document with the kept words joined by one space. All copies
    go, the first included. A NULL text has no words.
    """
    spark = docs.sparkSession
    symbols = Symbols(words=True, window=window, gram=gram)
    path = run_dir(spark, "passages")
    text_runs(docs, symbols).write.parquet(path)
    places = repeated_places(docs, mark_repeats(spark.read.parquet(path)), symbols)

    def strip(batches):
        for rows in batches:
            for ids, batch, found in unpacked(rows, SHARD_BYTES):
                starts, ends, offsets = word_spans(batch, WORD_BYTES)
                # Words get small numbers, equal for equal words of the shard.
                numbers = np.unique(word_values(batch.data, starts, ends), return_inverse=True)[1]
                data = batch.data.tobytes()
                automaton = _compile(numbers, offsets, found, window)
                out = []
                for i, doc_id in enumerate(ids):
                    low, high = int(offsets[i]), int(offsets[i + 1])
                    kept = np.ones(high - low, bool)
                    for start, end in _occurrences(automaton, numbers[low:high]):
                        kept[start:end] = False
                    words = [data[a:b] for a, b in zip(starts[low:high][kept].tolist(),
                                                       ends[low:high][kept].tolist())]
                    text = b" ".join(words)
                    out.append((doc_id, high - low, high - low - len(words),
                                hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return with_places(docs, places, "left").mapInArrow(strip, OUT_SCHEMA)


def _compile(numbers, offsets, found, window):
    """An automaton of the shard's passages, each as its sequence of word numbers."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for i, places in enumerate(found):
        for start, end in zip(*covered(places, window)):
            low = int(offsets[i])
            automaton.add_word(tuple(numbers[low + start:low + end].tolist()))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _occurrences(automaton, numbers: np.ndarray):
    """Disjoint word ranges that the automaton's passages cover in one document."""
    if not len(automaton) or not len(numbers):
        return []
    hits = np.array([(end + 1 - length, end + 1) for end, length in
                     automaton.iter(tuple(numbers.tolist()))], np.int64).reshape(-1, 2)
    return zip(*(x.tolist() for x in merge_ranges(hits[:, 0], hits[:, 1])))
