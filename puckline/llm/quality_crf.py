"""Quality rules for whole documents, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field gives every line a label from its own signs and its
neighbours' labels; Viterbi decoding finds the best labels of all lines together. A document is
kept when it passes two plain rules and most of its words stand in content lines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm.fingerprints import Batch, mix, text_slices, word_spans, word_values
from puckline.llm.repeats import WORD_BYTES

SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
_SPACES = b" \t\n\x0b\x0c\r"

FEATURES = ("bias", "symbols a word", "exclamation marks a word", "share of capitals",
            "share of words equal to the one before", "share of words in repeated triples",
            "line seen before", "fewer than four words")
SEQUENCE_LINES = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Lines(NamedTuple):
    """Lines with a word: their text's row, their words, and their signs as numbers in 0..1."""

    text: np.ndarray
    words: np.ndarray
    signs: np.ndarray


class LineModel(NamedTuple):
    """Weights of a sign for content, and scores of the label pairs of neighbouring lines."""

    weights: np.ndarray
    moves: np.ndarray


def _between(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def repeated_triples(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words that stand in a window of three words found twice or more in their text."""
    covered = np.zeros(len(values), bool)
    if len(values) < 3:
        return covered
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    marks = mix(values[:-2] + mix(values[1:-1] + mix(
        values[2:] + mix(text[:-2].astype(np.uint64) + np.uint64(1)))))
    at = np.flatnonzero(text[2:] == text[:-2])
    order = at[np.argsort(marks[at], kind="stable")]
    same = marks[order][1:] == marks[order][:-1]
    for found in (order[1:][same], order[:-1][same]):
        for step in range(3):
            covered[found + step] = True
    return covered


def measure(batch: Batch) -> tuple[dict[str, np.ndarray], Lines]:
    """The counts of every text and the signs of its lines."""
    data, offsets = batch
    starts, ends, words = word_spans(batch, WORD_BYTES)
    values = word_values(data, starts, ends)
    triples = repeated_triples(values, words)
    twice = np.zeros(len(values), bool)
    twice[1:] = values[1:] == values[:-1]

    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([offsets, breaks]))
    line_words = np.searchsorted(starts, edges)
    text = np.searchsorted(offsets, edges[:-1], "right") - 1
    full = np.flatnonzero(np.diff(line_words))
    seen, last, raw = set(), -1, data.tobytes()
    again = np.zeros(len(full), bool)
    for i, (row, low, high) in enumerate(zip(text[full].tolist(), edges[full].tolist(),
                                             edges[full + 1].tolist())):
        if row != last:
            seen, last = set(), row
        line = raw[low:high].removesuffix(b"\n")
        again[i] = line in seen
        seen.add(line)

    n = np.diff(line_words)[full]
    capitals, small = (_between(kind[data], edges)[full] for kind in (_UPPER, _LOWER))
    signs = np.column_stack([
        np.ones(len(full)), np.minimum(_between(_SYMBOL[data], edges)[full] / n, 1),
        np.minimum(_between(data == 33, edges)[full] / n, 1),
        capitals / np.maximum(capitals + small, 1), _between(twice, line_words)[full] / n,
        _between(triples, line_words)[full] / n, again, n < 4])
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    counts = {
        "n_words": np.diff(words),
        "word_chars": _between(_CODE_POINT[data] & (np.cumsum(inside[:-1]) > 0), offsets),
        "n_symbols": _between(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(text[full], again, len(offsets) - 1).astype(np.int64),
        "n_repeat_words": _between(triples, words)}
    return counts, Lines(text[full], n, signs)


def viterbi(content: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label (1: content) of every line.

    ``content`` scores each line as content against boilerplate at 0; ``first`` marks the first
    line of each text.
    """
    (bb, bc), (cb, cc) = moves.tolist()
    into_b, into_c = np.zeros(len(content), np.int8), np.zeros(len(content), np.int8)
    ahead = np.zeros(len(content))
    lead = 0.0
    for i, (score, new) in enumerate(zip(content.tolist(), first.tolist())):
        if new:
            lead = score
        else:
            # lead: how much better the texts' lines so far end in content than in boilerplate
            into_b[i], into_c[i] = lead + cb > bb, lead + cc > bc
            lead = score + max(lead + cc, bc) - max(lead + cb, bb)
        ahead[i] = lead
    labels = np.zeros(len(content), np.int8)
    follows = -1
    last = np.r_[first[1:], True] if len(first) else first
    for i in range(len(content) - 1, -1, -1):
        label = int(ahead[i] > 0) if last[i] else follows
        labels[i] = label
        follows = into_c[i] if label else into_b[i]
    return labels


def content_shares(lines: Lines, texts: int, model: LineModel) -> np.ndarray:
    """Share of each text's words that stand in content lines; 0 without words."""
    first = np.ones(len(lines.text), bool)
    first[1:] = lines.text[1:] != lines.text[:-1]
    labels = viterbi(lines.signs @ model.weights, first, model.moves)
    total = np.bincount(lines.text, lines.words, texts)
    return np.bincount(lines.text, lines.words * labels, texts) / np.maximum(total, 1)


def fit_line_model(texts: list[str | None], content: list[int], rounds: int = 300,
                   step: float = 0.3, pull: float = 1e-4) -> LineModel:
    """Fit the field by gradient ascent on its likelihood.

    The labels of texts stand for those of their lines. A long text is cut into several sequences of
    ``SEQUENCE_LINES`` lines, which bounds the tables that hold one row for each sequence.
    """
    _, lines = measure(Batch(*_joined(texts)))
    first = np.r_[True, lines.text[1:] != lines.text[:-1]]
    place = np.arange(len(first)) - np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    text = np.cumsum(place % SEQUENCE_LINES == 0) - 1
    place = place % SEQUENCE_LINES
    shape = (text.max() + 1, place.max() + 1)
    signs = np.zeros((*shape, len(FEATURES)))
    there = np.zeros(shape)
    truth = np.zeros(shape)
    signs[text, place], there[text, place] = lines.signs, 1
    truth[text, place] = np.asarray(content)[lines.text]
    weights, moves = np.zeros(len(FEATURES)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    pairs = there[:, 1:]
    want_moves = np.array([[(pairs * (truth[:, :-1] == a) * (truth[:, 1:] == b)).sum()
                            for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        scores = np.stack([np.zeros(shape), signs @ weights], -1)
        ahead, behind = np.zeros((*shape, 2)), np.zeros((*shape, 2))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, shape[1]):
            step_in = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1])
            ahead[:, t] = np.where(there[:, t, None] > 0, scores[:, t] + step_in, ahead[:, t - 1])
        for t in range(shape[1] - 2, -1, -1):
            after = scores[:, t + 1] + behind[:, t + 1]
            step_out = np.stack([np.logaddexp(after[:, 0] + m[0], after[:, 1] + m[1])
                                 for m in moves], -1)
            behind[:, t] = np.where(there[:, t + 1, None] > 0, step_out, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
        have_moves = np.array([[(np.exp(
            ahead[:, :-1, a] + moves[a, b] + scores[:, 1:, b] + behind[:, 1:, b] - total)
            * pairs).sum() for b in (0, 1)] for a in (0, 1)])
        slopes = (np.einsum("ij,ijk->k", truth * there - chance, signs) / there.sum()
                  - pull * weights, (want_moves - have_moves) / there.sum() - pull * moves)
        for value, slope, v in zip((weights, moves), slopes, speed):
            v *= 0.9
            v += slope
            value += step * 10 * v
    return LineModel(weights, moves)


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    raw = [(t or "").encode() for t in texts]
    return (np.frombuffer(b"".join(raw), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in raw])]))


def learn_line_model(docs: DataFrame, labels: DataFrame, sample: int = 1500) -> LineModel:
    """Fit on at most ``sample`` labelled documents of each quality, chosen by a hash of the id."""
    known = labels.filter("quality is not null").select(F.col("doc_id").alias("id"), "quality")
    rows = []
    for quality in (0, 1):
        chosen = known.filter(F.col("quality") == quality).orderBy(
            F.xxhash64("id"), "id").limit(sample)
        rows += docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select(
            "doc_id", "text", "quality").collect()
    rows = sorted((r for r in rows if (r.text or "").strip()), key=lambda r: r.doc_id)
    if not rows:
        return LineModel(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    return fit_line_model([r.text for r in rows], [r.quality for r in rows])


def judge_quality(docs: DataFrame, model: LineModel, least_share: float = 0.5) -> DataFrame:
    """Counts, content share and verdict of every whole document (``doc_id``, ``text``).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated triples. ``kept``:
    not failed, and at least ``least_share`` of the words in content lines. NULL texts have no
    words and fail.
    """

    def judge(batches):
        for rows in batches:
            for part, batch in text_slices(rows.column(1)):
                counts, lines = measure(batch)
                share = content_shares(lines, len(batch.offsets) - 1, model)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part], *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                     pa.array(share)], ["doc_id", *COUNTS, "content_share"])

    few = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                        + ", content_share double")
            .withColumn("base_failed", few)
            .withColumn("kept", ~few & (F.col("content_share") >= least_share)))


def keep_good_documents(docs: DataFrame, model: LineModel, least_share: float = 0.5) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    place = docs.columns.index("text")

    def clean(batches):
        for rows in batches:
            for part, batch in text_slices(rows.column(place)):
                counts, lines = measure(batch)
                words = counts["n_words"]
                share = content_shares(lines, len(words), model)
                keep = (words >= 50) & (100 * counts["n_repeat_words"] <= 50 * words) \
                    & (share >= least_share)
                yield rows.slice(part.start, part.stop - part.start).filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
