"""Periodic runs, conversation repair and source mixing against plain versions on made-up rows."""

import random
from itertools import groupby

import pytest

from puckline.llm import conversation_repair as repair
from puckline.llm import periodic_runs, source_mixing
from puckline.session import materialize


def plain_runs(words):
    """Every longest stretch of each period, the smallest period of a stretch only."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(6, 4 * p))


def periodic_words(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randrange(60))]
    if words and pick.random() < 0.5:
        start, period = pick.randrange(len(words)), pick.randrange(1, 8)
        words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)]
                 for i, w in enumerate(words)]
    return words


def test_runs_equal_those_of_a_plain_search():
    pick = random.Random(1)
    for _ in range(400):
        group = [periodic_words(pick) for _ in range(pick.randrange(1, 6))]
        for words, runs in zip(group, periodic_runs.find_runs(group)):
            assert [tuple(r) for r in runs.tolist()] == sorted(plain_runs(words), key=lambda r: (r[0], r[2]))


def test_runs_of_odd_texts(spark):
    rows = [(1, "go " * 9, "x"), (1, "go " * 9, "x"), (2, None, "x"), (3, " \n", None), (None, "a b " * 5 + "c", "x"),
            (4, "é ü " * 3, "x"), (5, " ".join(str(i % 50_000) for i in range(300_000)), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs).collect()
    result = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert len(found) == len(rows)
    assert result[1] == ([(0, 9, 1)], "go") and result[2] == result[3] == ([], "")
    assert result[None] == ([(0, 10, 2)], "a b c") and result[4] == ([], "é ü é ü é ü")
    assert result[5][0] == [(0, 300_000, 50_000)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_repair(turns):
    """The cheapest edits with whole strings, one turn after another."""
    def insert(ways):
        for _ in range(3):
            for state, (cost, letters) in list(ways.items()):
                for (start, role), end in repair.NEXT_STATE.items():
                    if start == state and role != "s":
                        way = (cost + 2, letters + "I")
                        ways[end] = min(ways.get(end, way), way)
        return ways

    ways = {0: (0, "")}
    for initial, fault in turns:
        edited = []
        for state, (cost, letters) in insert(ways).items():
            edited.append((state, (cost + 3, letters + "D")))
            if fault not in repair.MUST_GO:
                for (start, role), end in repair.NEXT_STATE.items():
                    if start == state and (role == initial or role != "s"):
                        price, letter = (0, "K") if role == initial else (2, "R")
                        edited.append((end, (cost + price + (fault is not None), letters + letter)))
        ways = {}
        for state, way in edited:
            ways[state] = min(ways.get(state, way), way)
    return min(way for state, way in insert(ways).items() if state in repair.COMPLETE)


def test_repairs_equal_those_of_a_plain_search():
    pick = random.Random(2)
    for _ in range(3000):
        turns = [(pick.choice("sua") if pick.random() < 0.9 else "", pick.choice([None, None, "truncated", "blank"]))
                 for _ in range(pick.randrange(12))]
        turns = [turn for turn in turns for _ in range(pick.choice([1, 1, 1, 7]))]
        runs = [(symbol, len(list(group))) for symbol, group in groupby(turns)]
        assert repair.cheapest_edits(runs) == plain_repair(turns)


def test_long_runs_need_few_steps():
    cost, letters = repair.cheapest_edits([(("u", None), 1_000_001), (("a", None), 1)])
    assert cost == 1_000_000 and letters.count("K") + letters.count("R") + letters.count("D") == 1_000_002


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
            (1, 3, "assistant", "Good day."), (2, 0, "user", "One."), (2, 1, "user", "two"),
            (3, None, None, None), (4, 5, "tool", "Done."), (None, 1, "assistant", "Yes.")]
    return spark.createDataFrame([(*r, "x") for r in rows],
                                 "conv_id long, turn int, role string, text string, fault string")


def test_repair_report(turns):
    rows = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    assert len(rows) == 5
    first = rows[1]
    assert (first.gaps, first.duplicate, first.illegal, first.cost, first.audit) == (1, 1, 1, 3, "KKDK")
    assert (rows[2].truncated, rows[2].cost, rows[2].audit) == (1, 3, "KR")
    assert (rows[3].blank, rows[3].gaps, rows[3].audit) == (1, 0, "D")
    assert (rows[4].cost, rows[4].audit) == (3, "D")
    assert (rows[None].cost, rows[None].audit) == (2, "IK")
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_repaired_turns(turns):
    rows = repair.repaired_turns(turns).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows] == [
        (None, "user", ""), (None, "assistant", "Yes."), (1, "system", "Be kind."), (1, "user", "Hello?"),
        (1, "assistant", "Good day."), (2, "user", "One."), (2, "assistant", "two")]


def plain_targets(sizes, weights):
    """Share out by weight; what does not fit goes to the others, until all fits."""
    full, total = set(), sum(sizes)
    while True:
        left = total - sum(3 * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        over = {i for i, w in enumerate(weights) if i not in full and left * w / open_weight > 3 * sizes[i]}
        if not over:
            return [3.0 * s if i in full else left * w / open_weight for i, (s, w) in enumerate(zip(sizes, weights))]
        full |= over


def test_targets_equal_those_of_repeated_sharing(spark):
    pick = random.Random(3)
    for _ in range(4):
        sizes = [pick.choice([0, 1, 5, 50, 1000, 9000]) for _ in range(12)] + [7]
        rows = [(f"s{i:02}" if i < 12 else None, n) for i, n in enumerate(sizes)]
        table = source_mixing.cycled_weights(spark.createDataFrame(rows, "source string, source_size long"), (5, 2, 1))
        got = {r.source: r.target for r in source_mixing.source_targets(table).collect()}
        want = plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(13)])
        assert [got[name] for name, _ in rows] == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(["w"] * pick.choice([3, 20, 400])), pick.choice(["a", "b", "b", "b", None]), "x")
            for i in range(600)] + [(600, None, "a", "x"), (600, None, "a", "x"), (None, " ", "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    measured = materialize(source_mixing.measured_documents(docs))
    targets = source_mixing.source_targets(
        source_mixing.cycled_weights(source_mixing.source_sizes(measured), (5, 2, 1)))
    plan = source_mixing.mixing_plan(measured, targets)
    planned = source_mixing.planned_documents(measured, plan).collect()
    assert len(planned) == len(rows) and all(0 <= r.copies <= 3 for r in planned)
    for source in ("a", "b", "c", None):
        own = [r for r in planned if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
    mix = source_mixing.mix_documents(docs, plan)
    assert mix.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert all(times.get(r.doc_id, 0) == r.copies for r in planned if r.doc_id not in (None, 600))
    assert source_mixing.planned_documents(measured.limit(0), plan).count() == 0
