"""Byte-level BPE token ids, computed by a SentencePiece model made from a rank file.

The rank file is a list of byte strings, each with its rank. Every byte becomes one printable
character, every byte string one piece, scored by its negative rank, so that SentencePiece joins
the lowest-ranked pair first. The text is not normalised. Each match of the split pattern is
encoded by itself, so no piece crosses a match.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from puckline.llm.fingerprints import row_slices

# How texts are split before encoding: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character 256 + b: never white space, never changed by SentencePiece.
BYTE_CHARACTERS = {byte: 256 + byte for byte in range(256)}
MATCHES_AT_ONCE = 1 << 18
KNOWN_MATCHES = 1 << 18
ROWS_AT_ONCE = 500


@dataclass(frozen=True)
class Vocabulary:
    """The byte string of every id, and the serialised SentencePiece model that encodes."""

    pieces: list[bytes]
    model: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file (``base64 rank`` a line, ranks from 0 without gaps)."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece))
                        for piece, rank in map(bytes.split, lines))
    pieces = [piece for _, piece in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranked) - 1}")
    return Vocabulary(pieces, serialise_model(pieces))


def as_characters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(BYTE_CHARACTERS)


def serialise_model(pieces: list[bytes]) -> bytes:
    model = model_pb2.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=as_characters(piece), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(pieces) + 1
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts; matches seen before are looked up, in a table of bounded size."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers end to end."""
        return self.encode_all([text]).values.to_numpy().tobytes()

    def encode_all(self, texts: Iterable[str]) -> pa.ListArray:
        """The ids of each text. Every different match among them is looked up once."""
        ids, waiting, ends = [self._ids([])], [], [0]
        for text in texts:
            ends.append(ends[-1])
            for matches in self._matches(text):
                ends[-1] += len(matches)
                waiting += matches
                if len(waiting) >= MATCHES_AT_ONCE:
                    ids.append(self._ids(waiting))
                    waiting = []
        of_matches = pa.concat_arrays([*ids, self._ids(waiting)])
        return pa.ListArray.from_arrays(of_matches.offsets.take(pa.array(ends)), of_matches.values)

    def _matches(self, text: str) -> Iterator[list[str]]:
        if len(text) <= MATCHES_AT_ONCE:
            return iter([self.pattern.findall(text)])
        matches = (m[0] for m in self.pattern.finditer(text))
        return iter(lambda: list(islice(matches, MATCHES_AT_ONCE)), [])

    def _ids(self, matches: list[str]) -> pa.ListArray:
        """The ids of each match."""
        known, places = self.known, pa.array(matches, pa.string()).dictionary_encode()
        different = places.dictionary.to_pylist()
        new = [m for m in different if m not in known]
        if new:
            if len(known) > KNOWN_MATCHES:
                known.clear()
                new = different
            ids = self.processor.encode([as_characters(m.encode()) for m in new], num_threads=1)
            known.update((m, array("i", i).tobytes()) for m, i in zip(new, ids))
        found = [known[m] for m in different]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.array(np.frombuffer(b"".join(found), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids).take(places.indices)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``. A NULL or empty text has none."""

    def encode(batches):
        encoder = Encoder(vocabulary)
        for rows in (part for whole in batches for part in row_slices(whole, 1)):
            ids = encoder.encode_all(text or "" for text in rows.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column(0), ids], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>"))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; NULL ids decode to nothing."""

    def decode(batches):
        pieces = pa.array(vocabulary.pieces, pa.binary())
        for rows in (whole.slice(at, ROWS_AT_ONCE) for whole in batches
                     for at in range(0, len(whole), ROWS_AT_ONCE)):
            ids = rows.column(1)
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
            # The chosen pieces lie end to end, so a text's bytes reach from its first piece to its last.
            chosen = pa.concat_arrays([pieces.take(ids.flatten()), pa.array([b""])])
            _, starts, data = chosen.buffers()
            starts = np.frombuffer(starts, np.int32)[ends]
            decoded = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(starts), data])
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded],
                                             ["doc_id", "ids", "decoded"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(decode, "doc_id long, ids array<int>, decoded binary"))
