"""Periodic runs of words: stretches that repeat one phrase over and over, and their collapse.

Every document's words become numbers of an alphabet of its own, so one enhanced suffix array
(suffix order, its inverse, and the common lengths of neighbours) serves a batch of documents and
no match crosses them. For each interval of suffixes that share exactly ``depth`` words, the
suffixes of all but its largest child are tested: does the suffix ``depth`` words further on, or
back, lie in the same interval? Then a phrase of that length stands twice in a row, and the word
after it breaks the repetition. Such squares are turned to the left while the words repeat, which
gives the whole run. The intervals are read off the common lengths; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm.fingerprints import row_slices

MIN_WORDS = 6
MIN_REPEATS = 4
# Documents are put together up to this many words; a longer one comes alone.
WORDS_AT_ONCE = 1 << 18
TESTS_AT_ONCE = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse by doubling; only suffixes still tied are sorted again.

    Each sequence ends in a symbol that occurs nowhere else.
    """
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    slots, keys, known = np.arange(len(symbols)), symbols[order], 1
    while True:
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order[slots]] = first
        tied = ~(new & np.r_[new[1:], True])
        slots = slots[tied]
        if not len(slots):
            return order, rank
        suffixes = order[slots]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + known]
        sort = np.argsort(keys, kind="stable")
        order[slots], keys = suffixes[sort], keys[sort]
        known *= 2


def common_lengths(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many symbols agree from ``a`` and ``b`` on, read forwards or (``step=-1``) backwards."""
    lengths = np.zeros(len(a), np.int64)
    going, width, last = np.arange(len(a)), 4, len(symbols) - 1
    while len(going):
        ahead = np.arange(width)
        at = (lengths[going, None] + ahead) * step
        differ = (symbols[np.clip(a[going, None] + at, 0, last)]
                  != symbols[np.clip(b[going, None] + at, 0, last)])
        found = differ.any(axis=1)
        lengths[going] += np.where(found, differ.argmax(axis=1), width)
        going = going[~found]
        width = min(width * 4, max(4, TESTS_AT_ONCE // max(len(going), 1)))
    return lengths


def neighbour_lengths(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common length of every suffix with the one before it in suffix order.

    Where the symbols before both suffixes agree, the length is one less than that of the suffix
    before in the text, so only the others are compared.
    """
    places = np.arange(len(symbols))
    before = np.empty_like(places)
    before[order[1:]], before[order[0]] = order[:-1], -1
    compared = symbols[places - 1] != symbols[before - 1]
    # The first suffix has none before it, so the one after it in the text has no length to go by.
    for place in (0, order[0], order[0] + 1):
        compared[place % len(places)] = True
    at = np.flatnonzero(compared & (before >= 0))
    lengths = np.zeros_like(places)
    lengths[at] = common_lengths(symbols, at, before[at])
    source = np.maximum.accumulate(np.where(compared, places, 0))
    return (lengths[source] - (places - source))[order]


def smaller_children(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """All children but the largest of every interval of suffixes with a common beginning.

    Rows are child start and end, interval start and end, and the interval's depth. Yields them
    in pieces, each with children of about ``TESTS_AT_ONCE`` suffixes.
    """
    children, closed, waiting = [], {}, 0
    open_intervals, number = [], 0
    depth = 0  # of the innermost open interval: [number, depth, start, last border, largest child]
    for k, length in enumerate([*lengths[1:].tolist(), 0], 1):
        start = k - 1
        while depth >= length and depth:
            interval = open_intervals[-1]
            child, largest = (interval[3], k), interval[4]
            if child[1] - child[0] > largest[1] - largest[0]:
                interval[4], child = child, largest
            children.append((*child, interval[0]))
            waiting += child[1] - child[0]
            if depth == length:
                interval[3] = k
                break
            closed[interval[0]] = (interval[2], k, depth)
            start = interval[2]
            open_intervals.pop()
            depth = open_intervals[-1][1] if open_intervals else 0
        if length > depth:
            open_intervals.append([number, length, start, k, (start, k)])
            number, depth = number + 1, length
        elif not depth and waiting >= TESTS_AT_ONCE:
            yield np.array([(a, b, *closed[i]) for a, b, i in children], np.int64)
            children, closed, waiting = [], {}, 0
    if children:
        yield np.array([(a, b, *closed[i]) for a, b, i in children], np.int64)


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and root length of every square whose next symbol breaks the repetition."""
    order, rank = suffix_order(symbols)
    found = [np.zeros((2, 0), np.int64)]
    for piece in smaller_children(neighbour_lengths(symbols, order)):
        low, high = piece[:, 0], piece[:, 1]
        sizes = high - low
        slots = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        left, right, depth = (np.repeat(piece[:, c], sizes) for c in (2, 3, 4))
        suffixes = order[slots]
        for start, other in ((suffixes, suffixes + depth), (suffixes - depth, suffixes - depth)):
            inside = other >= 0
            inside[inside] = (left[inside] <= rank[other[inside]]) & (rank[other[inside]] < right[inside])
            start, root = start[inside], depth[inside]
            breaks = symbols[start + root] != symbols[start + 2 * root]
            found.append(np.stack([start[breaks], root[breaks]]))
    start, root = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, root


def merge_squares(symbols: np.ndarray, start: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Runs (start, length, smallest period) of which the given squares are the right-hand ends.

    Of the squares with one end, the shortest is turned to the left as far as the symbols repeat.
    Longer ones that fit into the run it gives only repeat its phrase several times over.
    """
    end = start + 2 * root
    sort = np.lexsort((root, end))
    end, root = end[sort], root[sort]
    runs = [np.zeros((3, 0), np.int64)]
    while len(end):
        new = np.r_[True, end[1:] != end[:-1]]
        stop, period = end[new], root[new]
        turned = common_lengths(symbols, stop - 2 * period - 1, stop - period - 1, -1)
        length = turned + 2 * period
        runs.append(np.stack([stop - length, length, period]))
        left = ~new & (2 * root > length[np.cumsum(new) - 1])
        end, root = end[left], root[left]
    return np.concatenate(runs, axis=1)


def find_runs(sequences: list[list], min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> list[np.ndarray]:
    """Runs of every sequence, by start and period, as rows (start, length, period)."""
    symbols, starts, used = [-1], [], 0
    for words in sequences:
        numbers: dict = {}
        starts.append(len(symbols))
        symbols.extend([used + numbers.setdefault(word, len(numbers)) for word in words])
        used += len(numbers) + 1
        symbols.append(used - 1)
    symbols, starts = np.array(symbols, np.int64), np.array(starts, np.int64)
    start, length, period = merge_squares(symbols, *branching_squares(symbols))
    long = length >= np.maximum(min_words, min_repeats * period)
    runs = np.stack([start[long], length[long], period[long]], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    borders = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [at, 0, 0] for a, b, at in
            zip(borders, [*borders[1:], len(runs)], starts)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, each run cut down to its phrase said once."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period:start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the periodic runs of every whole text and cut each down to one phrase.

    Words are separated by ASCII white space. A run has at least ``min_words`` words, repeats its
    shortest phrase ``min_repeats`` times or more, and cannot be made longer. Returns ``doc_id``,
    ``n_words``, ``runs`` (word number of the start, length and period, by start and period) and
    ``collapsed``, the words left. A NULL or empty text has no words and no runs. Repeated rows
    are judged one by one. Other columns are not read.
    """

    def work(batches):
        for rows in (part for whole in batches for part in row_slices(whole, 1)):
            words = [(text or b"").split() for text in rows.column(1).to_pylist()]
            low = 0
            while low < len(words):
                high, size = low, 0
                while high < len(words) and (high == low or size + len(words[high]) <= WORDS_AT_ONCE):
                    size += len(words[high])
                    high += 1
                part = words[low:high]
                runs = find_runs(part, min_words, min_repeats)
                table = np.concatenate(runs)
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                fields = [pa.array(table[:, c]) for c in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(low, high - low), pa.array(map(len, part), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                         fields, ["start", "length", "period"])),
                     pa.array(map(collapse, part, runs), pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                low = high

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(work, f"doc_id long, n_words long, runs {RUNS}, collapsed string"))
