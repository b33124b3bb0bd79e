"""Near-duplicate documents by order min-hash and banded alignment.

Every text is a set of five-word pieces, each labelled with its occurrence number. A sketch takes
the few pieces with the smallest hashes and keeps them in text order, so texts collide when they
hold the same pieces in the same order, as texts within a small edit distance do. Colliding texts
are aligned word by word inside a band as wide as the allowed distance.

Equal texts are one text from the start. A bucket of colliding texts is never paired out. In a
first pass each text is compared with the bucket's first text and with its neighbour in an order
that puts similar texts side by side, which links most copies. Then buckets that still hold several
groups choose leaders, the texts that collide with most others first, and every text meets every
leader of its buckets, until each group in a bucket has a leader there.

A passage that many unlike texts share would put them all into one bucket. So the texts of crowded
buckets meet by their rarest word pairs instead, as many as it takes for any two similar texts to
have one in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.llm.fingerprints import Stretches, mix, text_slices, word_spans, word_values
from puckline.llm.repeats import WORD_BYTES
from puckline.session import materialize, run_dir

PIECE_WORDS = 5
# Two texts with a fifth of their words changed here and there share a sketch of two pieces in 4 of
# 100 cases, so 80 sketches bring 94 of 100 such pairs together.
SKETCHES = 80
KEPT_PIECES = 2
# The first pass needs few sketches: it only has to link texts that are much alike.
FIRST_SKETCHES = 16
# Words are counted in so many bins, which tells most unlike texts apart without their words.
BINS = 256
ODD_LONGS = BINS // 64
# Leaders that a bucket chooses in the first round, and how many times more in each further one.
LEADERS, MORE_LEADERS = 64, 16
# A bucket is crowded when it holds more groups than this.
CROWD = 32
# Word pairs are counted in so many bins, which orders them by how rare they are.
PAIR_BINS, PAIR_BLOCKS = 1 << 20, 16
_PLACE = np.uint64((1 << 24) - 1)


def text_pieces(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A mark for every five-word piece, and where each text's pieces begin.

    Texts shorter than a piece are one piece.
    """
    sizes = np.diff(offsets)
    pieces = np.maximum(sizes - PIECE_WORDS + 1, np.minimum(sizes, 1))
    if len(sizes) and sizes.max() > int(_PLACE):
        raise ValueError(f"a text has more than {int(_PLACE)} words")
    edges = np.concatenate([[0], np.cumsum(pieces)])
    text = np.repeat(np.arange(len(sizes)), pieces)
    start = offsets[text] + np.arange(len(text)) - edges[text]
    return Stretches(values).of(start, np.minimum(start + PIECE_WORDS, offsets[text + 1])), edges


def numbered_marks(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The marks mixed with their occurrence number in their text."""
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    order = np.lexsort((marks, text))
    new = np.ones(len(text), bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (marks[order][1:] != marks[order][:-1])
    run = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    labelled = np.empty_like(marks)
    labelled[order] = mix(marks[order] + (np.arange(len(text)) - run).astype(np.uint64))
    return labelled


def order_sketches(marks: np.ndarray, edges: np.ndarray, sketches: int = SKETCHES,
                   kept: int = KEPT_PIECES) -> np.ndarray:
    """One row of sketches for every text, drawn from its pieces."""
    pieces = np.diff(edges)
    labelled = numbered_marks(marks, edges)
    place = np.arange(len(marks)) - np.repeat(edges[:-1], pieces)
    out = np.zeros((len(pieces), sketches), np.uint64)
    some = np.flatnonzero(pieces)
    if not len(some):
        return out
    low = edges[some]
    tail = place.astype(np.uint64) & _PLACE
    # Labels are spread evenly already, so an odd factor is enough to put them in a new order.
    factors = mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(sketches):
        hashed = (labelled * factors[i] & ~_PLACE) | tail
        chosen = np.full((len(some), kept), -1, np.int64)
        for j in range(kept):
            least = np.minimum.reduceat(hashed, low)
            found = least != np.uint64(0xFFFFFFFFFFFFFFFF)
            at = low + (least & _PLACE).astype(np.int64)
            chosen[found, j] = at[found]
            hashed[at[found]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        chosen.sort(axis=1)
        sketch = np.full(len(some), i + 1, np.uint64)
        for j in range(kept):
            sketch = mix(sketch * np.uint64(3) + np.where(chosen[:, j] < 0, np.uint64(0),
                                                          marks[chosen[:, j]]))
        out[some, i] = sketch
    return out


def within_distance(a: list, b: list, limit: int) -> bool:
    """Whether at most ``limit`` words must be inserted, deleted or replaced to make a into b.

    The alignment table is filled inside a band of ``limit`` cells on both sides of the diagonal,
    one column at a time, with the differences of neighbouring cells as bits of two integers.
    """
    if len(a) < len(b):
        a, b = b, a
    low, high = 0, 0
    while low < len(b) and a[low] == b[low]:
        low += 1
    while high < len(b) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    a, b = a[low:len(a) - high], b[low:len(b) - high]
    limit = min(limit, len(a))
    if not limit or not b or len(a) - len(b) > limit:
        return len(a) <= limit
    where: dict = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    width = 2 * limit + 1
    band = (1 << width) - 1
    up, down = (1 << limit + 1) - 1 << limit, 0
    distance, edge = limit, 1 << width - 2
    for j, word in enumerate(b):
        match = where.get(word, 0)
        match = (match >> j - limit if j >= limit else match << limit - j) & band
        zero = (((match & up) + up ^ up) | match | down) & band
        right, left = down | band & ~(zero | up), zero & up
        if j < len(a) - limit:
            distance += not zero >> width - 1
        else:
            distance += bool(right & edge) - bool(left & edge)
            edge >>= 1
        if distance > 2 * limit + len(b) - len(a):
            return False
        up, down = left | band & ~(zero >> 1 | right), zero >> 1 & right
    return distance <= limit


def similar(a: bytes, b: bytes, least: float) -> bool:
    """Whether the word edit distance leaves a share of ``least`` of the longer text."""
    one, other = a.split(), b.split()
    return within_distance(one, other, int((1 - least) * max(len(one), len(other)) + 1e-9))


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (equal for equal texts), ``n_words``, ``bins``, ``odd`` and ``sketches``.

    ``bins`` has a byte for each bin of words, their number or 255, and ``odd`` a bit for each, set
    where that byte is odd. Texts without words go.
    """

    def sketch(batches):
        for rows in batches:
            for part, batch in text_slices(rows.column(2)):
                starts, ends, offsets = word_spans(batch, WORD_BYTES)
                values, n_words = word_values(batch.data, starts, ends), np.diff(offsets)
                marks = order_sketches(*text_pieces(values, offsets))
                bins = np.bincount(np.repeat(np.arange(len(n_words)), n_words) * BINS
                                   + (values % np.uint64(BINS)).astype(np.int64),
                                   minlength=len(n_words) * BINS)
                bins = np.minimum(bins, 255).astype(np.uint8)
                odd = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(n_words) + 1, dtype=np.int32) * ODD_LONGS),
                    pa.array(np.packbits(bins & 1).view(np.int64)))
                bins = pa.Array.from_buffers(pa.binary(), len(n_words), [
                    None, pa.py_buffer(np.arange(len(n_words) + 1, dtype=np.int32) * BINS), pa.py_buffer(bins)])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(marks) + 1, dtype=np.int32) * SKETCHES),
                    pa.array(marks.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part], rows.column(1)[part], pa.array(n_words), bins, odd, lists],
                    ["doc_id", "text_key", "n_words", "bins", "odd", "sketches"]).filter(pa.array(n_words > 0))

    text = F.col("text").cast("binary")
    return (docs.select(F.col("doc_id").cast("long"), F.md5(text).alias("text_key"),
                        text.alias("text")).filter("text is not null")
            .mapInArrow(sketch, "doc_id long, text_key string, n_words long, bins binary, "
                                "odd array<long>, sketches array<long>"))


def linked_neighbours(batches):
    """Link sorted members (``text_key``, ``bucket``) to the first of their bucket and to the one before.

    The last row has ``part`` set and holds the task's first and last member with their buckets.
    """
    names = ["text_key", "other", "part", "first_bucket", "last_bucket"]
    bucket = first = last = head = None
    for rows in batches:
        if not len(rows):
            continue
        keys, buckets = rows.column(0), rows.column(1).to_numpy()
        head = head or (keys[0].as_py(), int(buckets[0]))
        new = np.r_[bucket is None or buckets[0] != bucket, buckets[1:] != buckets[:-1]]
        # Two keys from the batch before stand in front: its last bucket's first, and its last.
        known = pa.concat_arrays([pa.array([first, last], keys.type), keys])
        place = np.arange(len(keys)) + 2
        firsts = np.maximum.accumulate(np.where(new, place, 0))
        inner = np.flatnonzero(~new)
        nothing = pa.nulls(2 * len(inner), pa.int64())
        befores = np.where(place[inner] > 2, place[inner] - 1, 1)
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(np.tile(inner, 2))),
             known.take(pa.array(np.r_[firsts[inner], befores])), nothing, nothing, nothing], names)
        bucket, first, last = int(buckets[-1]), known[int(firsts[-1])].as_py(), keys[-1].as_py()
    if head:
        yield pa.RecordBatch.from_arrays(
            [pa.array([head[0]]), pa.array([last]), pa.array([TaskContext.get().partitionId()], pa.int64()),
             pa.array([head[1]], pa.int64()), pa.array([bucket], pa.int64())], names)


def candidate_pairs(texts: DataFrame, folder: str | None = None) -> DataFrame:
    """Pairs of different texts to align: at most two for each text and sketch.

    Buckets are sorted over all tasks, so a very large one spans several of them. Each task links
    its own part of the bucket, and the parts are linked where they meet.
    """
    spark = texts.sparkSession
    order = ("bucket", "near", "nearer", "text_key")
    members = texts.select("text_key", F.explode("sketches").alias("bucket"),
                           F.element_at("sketches", 1).alias("near"),
                           F.element_at("sketches", 2).alias("nearer"))
    path = f"{folder or run_dir(spark, 'near-duplicates')}/neighbours"
    (members.repartitionByRange(*order).sortWithinPartitions(*order).select("text_key", "bucket")
     .mapInArrow(linked_neighbours, "text_key string, other string, part long, first_bucket long, "
                                    "last_bucket long").write.parquet(path))
    links = spark.read.parquet(path)
    # One row for each task of the sort.
    tasks = Window.orderBy("part")
    seams = (links.filter("part is not null")
             .select("text_key", "first_bucket", F.lag("other").over(tasks).alias("other"),
                     F.lag("last_bucket").over(tasks).alias("bucket_before"))
             .filter("first_bucket = bucket_before"))
    return (links.filter("part is null").select("text_key", "other")
            .unionByName(seams.select("text_key", "other")).filter("other <> text_key")
            .select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b"))
            .distinct())


def packed_members(docs: DataFrame, sketched: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """``text_key``, ``bins``, ``odd`` and the compressed text of all ``members``, stored for several rounds."""

    def pack(batches):
        press = zstandard.ZstdCompressor(level=3)
        for rows in batches:
            packed = [press.compress(t) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())],
                                             ["text_key", "packed"])

    text = F.col("text").cast("binary")
    wanted = (sketched.select("text_key", "bins", "odd").join(members.select("text_key").distinct(), "text_key", "left_semi")
              .groupBy("text_key").agg(F.first("bins").alias("bins"), F.first("odd").alias("odd")))
    path = f"{folder}/texts"
    (docs.filter("text is not null").select(F.md5(text).alias("text_key"), text.alias("t"))
     .mapInArrow(pack, "text_key string, packed binary")
     .groupBy("text_key").agg(F.first("packed").alias("packed"))
     .join(wanted, "text_key").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """The pairs with a column of both texts."""
    one, other = (texts.select(F.col("text_key").alias(k), F.col(column).alias(f"{column}_{k}"))
                  for k in "ab")
    return (pairs.join(one, "a").join(other, "b")
            .select(*pairs.columns, f"{column}_a", f"{column}_b"))


def possible_links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs without those whose counts of words alone exceed the allowed edit distance.

    ``pairs`` has ``a``, ``b`` and ``longer``, the number of words of the longer text.

    One edit takes a word from one bin at most and adds one to another, so no similar pair is lost.
    """

    def compare(batches):
        for rows in batches:
            one, other = (np.frombuffer(b"".join(rows.column(i).to_pylist()), np.uint8)
                          .reshape(-1, BINS).astype(np.int32) for i in (3, 4))
            more = one - other
            edits = np.maximum(np.maximum(more, 0).sum(1), np.maximum(-more, 0).sum(1))
            allowed = (1 - least) * rows.column(2).to_numpy() + 1e-9
            yield rows.select([0, 1]).filter(pa.array(edits <= allowed))

    return with_both(pairs, texts, "bins").mapInArrow(compare, "a string, b string")


def verified_links(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are within the allowed edit distance."""

    def align(batches):
        press = zstandard.ZstdDecompressor()
        for rows in batches:
            keep = [similar(press.decompress(a.as_py()), press.decompress(b.as_py()), least)
                    for a, b in zip(rows.column(2), rows.column(3))]
            yield rows.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return with_both(pairs, texts, "packed").mapInArrow(align, "a string, b string")


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of every linked node's connected group.

    Each round links every node's larger neighbours to the smallest one, then the smaller ones,
    until groups are stars. Minima are aggregated before the exchange, so a node with very many
    links does not burden one task.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        inner = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b"))
        links = materialize(inner.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def shared_buckets(sketched: DataFrame, path: str) -> DataFrame:
    """``bucket``, ``text_key`` and ``n_words`` of all texts that share a bucket with others.

    Most texts share none, so buckets are exchanged with a short number of the text, and only what
    is left gets its key back.
    """
    spark, number = sketched.sparkSession, F.xxhash64("text_key").alias("number")
    every = sketched.select(number, F.explode("sketches").alias("bucket"))
    shared = (every.groupBy("bucket").agg(F.min("number").alias("low"), F.max("number").alias("high"))
              .filter("low <> high").select("bucket"))
    keys = sketched.select(number, "text_key", "n_words").distinct()
    every.join(shared, "bucket").distinct().join(keys, "number").drop("number").write.parquet(path)
    return spark.read.parquet(path).select("bucket", "text_key", "n_words")


def with_met(members: DataFrame) -> DataFrame:
    """Add ``met``, the number of texts in all buckets of a text; texts that meet none go."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = members.join(sizes, "bucket").groupBy("text_key").agg(F.sum("size").alias("met"))
    return materialize(members.join(met, "text_key").select("bucket", "text_key", "n_words", "met"))


def counted_pairs(marks: np.ndarray) -> np.ndarray:
    """The bin in which each word pair is counted."""
    return (marks & np.uint64(PAIR_BINS - 1)).astype(np.int64)


def word_pairs(values: np.ndarray, offsets: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """A mark for every two neighbouring words, and where each text's pairs begin.

    A text of n words has n + 1 pairs, since its first and last word also stand in one alone. An edit
    changes two pairs at most. If half of the words may differ, the marks are those of single words.
    """
    edges = offsets + np.arange(len(offsets))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(text)) + text
    marks = np.zeros(edges[-1], np.uint64)
    marks[at] = values[offsets[0]:offsets[-1]]
    if least > 0.5:
        before = np.zeros_like(marks)
        before[at + 1] = marks[at]
        marks = mix(before * np.uint64(3) + marks)
    return numbered_marks(marks, edges), edges


def rarest_pairs(marks: np.ndarray, edges: np.ndarray, counts: np.ndarray, least: float) -> pa.ListArray:
    """So many of each text's rarest pairs that any two similar texts have one of them in common.

    Of the n + 1 pairs of a text, a similar one lacks 2 (1 - least) n at most. All texts order
    their pairs alike, so the first pair that both hold is among that many and one more.
    """
    size = np.diff(edges)
    text = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((marks, counts[counted_pairs(marks)], text))
    lost = (2 if least > 0.5 else 1) * (1 - least) * (size - 1) + 1e-6
    chosen = np.minimum(lost.astype(np.int64) + 1, size)
    first = np.arange(len(text)) - edges[text] < chosen[text]
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(chosen)].astype(np.int32)),
                                    pa.array(marks[order][first].view(np.int64)))


def unpacked_pairs(rows: pa.RecordBatch, column: int, least: float):
    """Word pairs of a batch of compressed texts, and where each text's pairs begin."""
    press = zstandard.ZstdDecompressor()
    texts = pa.array([press.decompress(t) for t in rows.column(column).to_pylist()], pa.large_binary())
    for part, batch in text_slices(texts):
        starts, ends, offsets = word_spans(batch, WORD_BYTES)
        yield part, *word_pairs(word_values(batch.data, starts, ends), offsets, least)


def pair_counts(packed: DataFrame, least: float) -> np.ndarray:
    """How often the texts hold the word pairs of each bin: a table of fixed size."""

    def count(batches):
        total = np.zeros(PAIR_BINS, np.int64)
        for rows in batches:
            for _, marks, _ in unpacked_pairs(rows, 0, least):
                total += np.bincount(counted_pairs(marks), minlength=PAIR_BINS)
        if total.any():
            blocks = np.split(total, PAIR_BLOCKS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PAIR_BLOCKS), pa.int32()),
                                              pa.array([b.tobytes() for b in blocks])], ["block", "counts"])

    def add(batches):
        sums: dict = {}
        for rows in batches:
            for block, counts in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([b.tobytes() for b in sums.values()], pa.binary())],
                                         ["block", "counts"])

    schema = "block int, counts binary"
    blocks = packed.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(blocks)])


def rare_pair_buckets(crowded: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``text_key``, ``n_words`` and the text's rarest word pairs as ``sketches``."""
    wanted = texts.join(crowded.select("text_key", "n_words"), "text_key").select("text_key", "n_words", "packed")
    counts = pair_counts(wanted.select("packed"), least)

    def choose(batches):
        for rows in batches:
            for part, marks, edges in unpacked_pairs(rows, 2, least):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0)[part], rows.column(1)[part], rarest_pairs(marks, edges, counts, least)],
                    ["text_key", "n_words", "sketches"])

    return wanted.mapInArrow(choose, "text_key string, n_words long, sketches array<long>")


def spread_crowds(members: DataFrame, texts: DataFrame, roots: DataFrame, least: float, folder: str) -> DataFrame:
    """The members with their crowded buckets replaced by buckets of rare word pairs.

    Similar texts of a crowded bucket always share one of the new buckets, so no link is lost.
    ``roots`` are the groups found so far: a bucket full of copies of one text is not crowded.
    """
    placed = (members.join(roots, F.col("text_key") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "text_key")).drop("node"))
    crowds = materialize(placed.select("bucket", "root").distinct().groupBy("bucket").count()
                         .filter(F.col("count") > CROWD).select("bucket"))
    if crowds.isEmpty():
        return members
    crowded = materialize(members.join(crowds, "bucket").select("text_key", "n_words").distinct())
    spread = shared_buckets(materialize(rare_pair_buckets(crowded, texts, least)), f"{folder}/crowds")
    return with_met(members.join(crowds, "bucket", "left_anti").select(*spread.columns).unionByName(spread))


def met_leaders(members: DataFrame, leaders: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of each text and the leaders of its buckets, with the ``longer`` one's words.

    Leaders of the text's own group are left out, and so are those too far from it by their length or
    by ``odd``: one edit changes two of its bits at most. Most unlike texts go here, before their
    pairs are exchanged.
    """
    longer = F.greatest("n_words", "leader_words")
    allowed = (1 - least) * longer + 1e-9
    flipped = sum(F.bit_count(F.get("odd", F.lit(i)).bitwiseXOR(F.get("leader_odd", F.lit(i))))
                  for i in range(ODD_LONGS))
    return (members.join(leaders, (members["bucket"] == leaders["bucket"])
                         & (F.col("root") != F.col("leader_root"))
                         & (F.abs(F.col("n_words") - F.col("leader_words")) <= allowed)
                         & (flipped <= 2 * allowed))
            .select(F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b"),
                    longer.alias("longer")).distinct())


def linked_groups(members: DataFrame, texts: DataFrame, tried: DataFrame, roots: DataFrame,
                  least: float) -> DataFrame:
    """``node`` and ``root`` of all linked texts, after every text has met the leaders of its buckets.

    ``texts`` has ``text_key``, ``bins``, ``odd`` and ``packed`` of all members, ``tried`` the pairs aligned
    before, and ``roots`` the groups they gave. In each round a bucket chooses leaders among the groups that have none there, many
    more than in the round before, so even a bucket of very many unlike texts is done after few rounds.
    """
    members = members.join(texts.select("text_key", "odd"), "text_key")
    led, most = None, LEADERS
    while True:

        def with_roots(rows):
            return (rows.join(roots, F.col("text_key") == F.col("node"), "left")
                    .withColumn("root", F.coalesce("root", "text_key")).drop("node"))

        placed = with_roots(members)
        mixed = (placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .filter("low <> high").select("bucket"))
        members = materialize(placed.join(mixed, "bucket"))
        waiting = members
        if led is not None:
            known = with_roots(led).select("bucket", "root").distinct()
            waiting = members.join(known, ["bucket", "root"], "left_anti")
        leaders = materialize(
            waiting.groupBy("bucket", F.pmod(F.xxhash64("root"), F.lit(most)).alias("part"))
            .agg(F.max(F.struct("met", "text_key", "n_words", "root", "odd")).alias("l"))
            .select("bucket", F.col("l.text_key").alias("leader"), F.col("l.n_words").alias("leader_words"),
                    F.col("l.root").alias("leader_root"), F.col("l.odd").alias("leader_odd")))
        if leaders.isEmpty():
            return roots
        met = met_leaders(members, leaders, least).join(tried, ["a", "b"], "left_anti")
        pairs = materialize(possible_links(met, texts, least))
        links = materialize(verified_links(texts, pairs, least))
        if not links.isEmpty():
            roots = connected_groups(links.unionByName(
                roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        tried = tried.unionByName(pairs)
        new = leaders.select("bucket", F.col("leader").alias("text_key"))
        led = new if led is None else led.unionByName(new)
        members = members.drop("root")
        most *= MORE_LEADERS


def similar_texts(docs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """``node`` and ``root`` of all texts that are linked to others, stored.

    The search's own tables are removed at the end, and so is the data its plans exchanged: Spark
    deletes that once the plans are collected, which it would otherwise do every half an hour.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    texts = (sketched.select("text_key", F.slice("sketches", 1, FIRST_SKETCHES).alias("sketches"))
             .groupBy("text_key").agg(F.first("sketches").alias("sketches")))
    pairs = materialize(candidate_pairs(texts, folder))
    shared = with_met(shared_buckets(sketched, f"{folder}/buckets"))
    packed = packed_members(docs, sketched, shared, folder)
    roots = connected_groups(verified_links(packed, pairs, least))
    roots = linked_groups(spread_crowds(shared, packed, roots, least, folder), packed, pairs, roots, least)
    # The groups are stored by now, so nothing reads these tables again.
    del texts, pairs, shared, packed
    jvm = spark.sparkContext._jvm
    made = jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    jvm.System.gc()
    return roots


def group_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``root``, ``group_id`` and ``group_size``.

    Documents are in one group when a chain of texts links them, each with a word edit similarity
    of ``least`` or more to the next. ``group_id`` is the smallest id in the group and ``root``
    the key of one of its texts, which tells groups apart where ids repeat. Texts without words,
    NULL included, are left alone: each such row is a group by itself.
    """
    sketched = materialize(sketch_texts(docs))
    roots = similar_texts(docs, sketched, least)
    members = (sketched.select("doc_id", "text_key")
               .join(roots, F.col("text_key") == F.col("node"), "left")
               .select("doc_id", "text_key", F.coalesce("root", "text_key").alias("root")))
    groups = members.groupBy("root").agg(F.min("doc_id").alias("group_id"),
                                         F.count("*").alias("group_size"))
    grouped = members.join(groups, "root").select("doc_id", "text_key", "root", "group_id",
                                                  "group_size")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    wordless = docs.filter(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return grouped.unionByName(wordless.select(
        F.col("doc_id").cast("long"), F.md5(text).alias("text_key"), F.md5(text).alias("root"),
        F.col("doc_id").cast("long").alias("group_id"), F.lit(1).cast("long").alias("group_size")))


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    The document with the smallest id stays. Of rows that repeat both id and text, one stays.
    """
    groups = group_near_duplicates(docs, least)
    # Many texts may share an id; the smallest text decides then.
    kept = groups.groupBy("root", "group_id").agg(F.min(F.struct("doc_id", "text_key")).alias("k"))

    def row_key(doc_id, text_key):
        return F.concat_ws(":", text_key, doc_id.cast("long").cast("string"))

    # One key for text and id, so that the documents are exchanged once for both steps.
    keys = kept.select(row_key(F.col("k.doc_id"), F.col("k.text_key")).alias("__key"))
    text_key = F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return (docs.withColumn("__key", row_key(F.col("doc_id"), text_key)).join(keys, "__key", "left_semi")
            .dropDuplicates(["__key"]).select(*docs.columns))
