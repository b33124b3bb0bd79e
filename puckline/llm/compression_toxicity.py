"""Toxicity scores from how well two Zstandard dictionaries compress a text.

One dictionary is made of pieces typical of toxic documents, the other of ordinary ones; both end
in the same common words, so ordinary text compresses alike with either. The text is cut into
windows of a few words. A window that the toxic dictionary compresses shorter speaks for
toxicity, and a calibrated scale turns the savings of all windows into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm.fingerprints import row_slices

WORD = re.compile(r"[^\W\d_]+")
WINDOW_WORDS = 12
PIECE_LENGTHS = range(4, 9)
COMMON_WORDS = 2500
LEVEL = 9
# Log-odds of toxicity where no toxic text was seen.
UNKNOWN = -5.0


class ToxicityModel(NamedTuple):
    """The two dictionaries and the calibrated weights of the savings."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def _pieces(text: str) -> set[str]:
    """The beginnings of the text's words, each with the space before it."""
    return {" " + word[:n] for word in set(WORD.findall(text.lower()))
            for n in PIECE_LENGTHS if len(word) >= n}


def make_dictionaries(texts: list[str], toxic: list[int], least: float = 3.5) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary.

    A piece is typical of toxic texts when the share of them that hold it exceeds the share of
    ordinary texts by ``least`` standard errors.
    """
    held = [Counter(), Counter()]
    words = Counter()
    for text, label in zip(texts, toxic):
        held[label].update(_pieces(text))
        if not label:
            words.update(" " + w for w in set(WORD.findall(text.lower())))
    many = [max(toxic.count(0), 1), max(toxic.count(1), 1)]

    def excess(piece: str) -> float:
        rare, often = ((held[k][piece] + 0.5) / (many[k] + 1) for k in (0, 1))
        return (often - rare) / math.sqrt(often / many[1] + rare / many[0])

    typical: list[str] = []
    for piece in sorted((p for p, n in held[1].items() if n > 2 and excess(p) > least),
                        key=lambda p: (-len(p), p)):
        if not any(piece in longer for longer in typical):
            typical.append(piece)
    ranked = [w for w, _ in sorted(words.items(), key=lambda w: (-w[1], w[0]))[:2 * COMMON_WORDS]]
    common = "".join(reversed(ranked[:COMMON_WORDS])).encode()
    bad = "".join(typical).encode()
    # The same length before the common words makes their matches cost the same.
    plain = "".join(ranked[COMMON_WORDS:]).encode()[:len(bad)].rjust(len(bad))
    return bad + common, plain + common


class Savings:
    """Measures what the toxic dictionary saves on each window of a text."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.pressers = [zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=params) for content in (ordinary, toxic)]

    def signs(self, text: str | None) -> tuple[float, ...]:
        """Numbers that sum up the savings of the whole text's windows."""
        words = WORD.findall((text or "").lower())
        if not words:
            return (1.0,) + (0.0,) * 5
        windows = [(" " + " ".join(words[i:i + WINDOW_WORDS])).encode()
                   for i in range(0, len(words), WINDOW_WORDS)]
        sizes = np.array([len(w) for w in windows], "<u8")
        spans = np.column_stack([np.cumsum(sizes) - sizes, sizes]).astype("<u8")
        plain, toxic = (self._lengths(p, b"".join(windows), spans) for p in self.pressers)
        saved = plain - toxic
        top = np.sort(saved)[::-1][:3]
        n = len(saved)
        return (1.0, saved.mean() / 2, top[0] / 8, top.sum() / 16, (saved >= 3).sum() / math.sqrt(n) / 2,
                saved.sum() / math.sqrt(n) / 8)

    @staticmethod
    def _lengths(presser, data: bytes, spans: np.ndarray) -> np.ndarray:
        packed = presser.multi_compress_to_buffer(
            zstandard.BufferWithSegments(data, spans.tobytes()), threads=1)
        return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


def fit_toxicity_model(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Make the dictionaries from two thirds of the texts and calibrate the score on the rest."""
    part = [i % 3 for i in range(len(texts))]
    dictionaries = make_dictionaries([t for t, p in zip(texts, part) if p],
                                     [y for y, p in zip(toxic, part) if p])
    savings = Savings(*dictionaries)
    signs = np.array([savings.signs(t) for t, p in zip(texts, part) if not p]).reshape(-1, 6)
    truth = np.array([y for y, p in zip(toxic, part) if not p], float)
    weights = np.zeros(6)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(signs @ weights, -30, 30)))
        slope = signs.T @ (truth - chance) - 0.1 * weights
        bend = (signs * (chance * (1 - chance))[:, None]).T @ signs + 0.1 * np.eye(6)
        weights += np.linalg.solve(bend, slope)
    return ToxicityModel(*dictionaries, weights)


def held_out(doc_id) -> F.Column:
    """Documents kept from learning: one in five, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class, none of them held out.

    Without toxic ones among them nothing is known of toxicity, and every text gets a low score.
    """
    known = (labels.filter("toxic is not null").filter(~held_out("doc_id"))
             .select(F.col("doc_id").alias("id"), "toxic"))
    rows = []
    for toxic in (0, 1):
        chosen = known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(sample)
        rows += docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select(
            F.xxhash64("id").alias("order"), "text", "toxic").collect()
    rows.sort(key=lambda r: (r.order, r.text or ""))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity_model([r.text or "" for r in rows], [r.toxic for r in rows])
    taken = sum(r.toxic for r in rows) / max(len(rows), 1)
    if 0 < share < 1 and 0 < taken < 1:
        # The sample may hold more toxic texts than the corpus; the base rate is set right.
        model.weights[0] += math.log(share / (1 - share)) - math.log(taken / (1 - taken))
    elif not taken:
        model.weights[:] = 0
        model.weights[0] = UNKNOWN
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL and empty texts get a score too."""

    def score(batches):
        savings = Savings(model.toxic, model.ordinary)
        for rows in (part for whole in batches for part in row_slices(whole, 1)):
            signs = np.array([savings.signs(t) for t in rows.column(1).to_pylist()]).reshape(-1, 6)
            chance = 1 / (1 + np.exp(-np.clip(signs @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(chance)],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double"))
