"""The corpus operators against plain rewordings of what they promise, on small made-up rows."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from puckline.llm import (benchmark_suffixes, bpe, compression_toxicity, credentials,
                          order_minhash, phrase_automata, quality_crf, repeats, slot_sharding,
                          suffix_index, warc_bundles)
from puckline.session import run_dir

# An extra column whose name an operator uses itself.
SCHEMA = "doc_id long, text string, kept string, places string"


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def odd_texts():
    base = words(300, 1)
    passage = " ".join(words(60, 2))
    changed = base[:100] + ["new"] + base[101:200] + base[202:]
    return [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(changed)),
        (4, " ".join(words(80, 3)) + "\n" + passage + " " + " ".join(words(50, 4))),
        (5, passage + " ending"), (6, "ab" * 300), (7, None), (8, ""), (9, " \n\t "), (10, "é ß 漢字 🙂"),
        (11, " ".join(words(70, 5))), (11, " ".join(words(70, 5))), (11, " ".join(words(70, 6))),
        (None, " ".join(words(70, 7))), (None, None), (12, "one two three"), (13, "one two three"),
        (14, " ".join(words(20_000, 8)))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in odd_texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(sequences, length):
    """Whether each symbol survives, by looking every window up among all others."""
    seen = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    kept = []
    for s in sequences:
        keep = [True] * len(s)
        for i in range(len(s) - length + 1):
            if seen[s[i:i + length]] > 1:
                keep[i:i + length] = [False] * length
        kept.append(keep)
    return kept


def as_bag(rows):
    return Counter(tuple(r) for r in rows)


def test_repeated_bytes_are_removed(docs, nothing):
    texts = [(i, (t or "").encode()) for i, t in odd_texts()]
    want = []
    for (i, text), keep in zip(texts, without_repeats([t for _, t in texts], 200)):
        left = bytes(b for b, k in zip(text, keep) if k)
        spans = sum(not k and (j == 0 or keep[j - 1]) for j, k in enumerate(keep))
        want.append((i, len(text), len(text) - len(left), spans, sha(left)))
    found = suffix_index.remove_long_repeats(docs)
    assert as_bag(found.drop("kept").collect()) == as_bag(want)
    assert suffix_index.remove_long_repeats(nothing).count() == 0


def test_suffix_arrays_merge_geometrically(spark, docs):
    batches = [docs.filter(f"coalesce(doc_id, 0) % 4 = {k}") for k in range(4)]
    index = suffix_index.SuffixIndex(spark, run_dir(spark, "suffix-index"), 200)
    levels = []
    for batch in batches:
        index.add(batch)
        levels.append([level for level, _ in index.levels])
    assert levels == [[0], [1], [1, 0], [2]]
    in_batches = suffix_index.remove_repeated_bytes(docs, index)
    at_once = suffix_index.remove_long_repeats(docs)
    assert as_bag(in_batches.collect()) == as_bag(at_once.collect())


def test_recurring_passages_are_removed(docs, nothing):
    texts = [(i, tuple(split_words(t))) for i, t in odd_texts()]
    want = []
    for (i, text), keep in zip(texts, without_repeats([t for _, t in texts], 35)):
        left = [w for w, k in zip(text, keep) if k]
        want.append((i, len(text), len(text) - len(left), sha(" ".join(left)), " ".join(left)))
    assert as_bag(phrase_automata.remove_recurring_passages(docs).collect()) == as_bag(want)
    assert phrase_automata.remove_recurring_passages(nothing).count() == 0


def test_texts_without_ids_keep_what_repeats_elsewhere(spark):
    # Both texts hold the same letters in another order, so they agree in length and sum of bytes.
    repeated, other = words(60, 2), words(60, 3)
    texts = [" ".join(repeated + other), " ".join(other[::-1] + repeated[::-1]), " ".join(repeated)]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (5, texts[2])],
                                 "doc_id long, text string")
    by_words = phrase_automata.remove_recurring_passages(docs).collect()
    assert sorted(r.n_removed for r in by_words) == [0, 60, 60]
    by_bytes = suffix_index.remove_long_repeats(docs).collect()
    assert sorted(r.n_removed > 0 for r in by_bytes) == [False, True, True]


def test_crowded_passages_are_removed_alike(spark, monkeypatch):
    # One passage in many texts, each with other words around it and some cut short.
    passage = words(60, 2)
    texts = [" ".join(words(20, 100 + i) + passage[i % 3:60 - i % 7] + words(20, 200 + i))
             for i in range(40)]
    docs = spark.createDataFrame([(i % 30, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for remove in (suffix_index.remove_long_repeats, phrase_automata.remove_recurring_passages):
        together = as_bag(remove(docs).collect())
        with monkeypatch.context() as few:
            few.setattr(repeats, "MOST_COMPARED", 1)
            assert as_bag(remove(docs).collect()) == together
    kept = without_repeats([tuple(split_words(t)) for t in texts], 35)
    assert Counter(r[2] for r in together) == Counter(k.count(False) for k in kept)


def test_token_ids_match_a_reference_encoder(docs, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
    vocabulary = bpe.read_vocabulary(path)
    found = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    want = [(i, tuple(reference.encode_ordinary(t or "")), (t or "").encode())
            for i, t in odd_texts()]
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found) == Counter(want)
    assert bpe.encode_texts(nothing, vocabulary).count() == 0
    encoder = bpe.Encoder(vocabulary)
    for text in ("  two  spaces \r\n\n x", "<|endoftext|>", "can't  stop 12345!!", "\x00\x07"):
        assert encoder.encode(text) == b"".join(
            i.to_bytes(4, "little") for i in reference.encode_ordinary(text))


def test_texts_encoded_together_look_up_each_match_once(monkeypatch):
    vocabulary = bpe.Vocabulary(pieces := [bytes([b]) for b in range(256)], bpe.serialise_model(pieces))
    encoder, asked = bpe.Encoder(vocabulary), []
    processor = encoder.processor

    class Watched:
        def encode(self, matches, **options):
            asked.extend(matches)
            return processor.encode(matches, **options)

    encoder.processor = Watched()
    monkeypatch.setattr(bpe, "KNOWN_MATCHES", 0)
    texts = ["one two", "", "one three", "one two"] * 5
    assert encoder.encode_all(texts).to_pylist() == [list(t.encode()) for t in texts]
    assert len(asked) == len(set(asked)) == 3
    monkeypatch.setattr(bpe, "MATCHES_AT_ONCE", 4)
    assert encoder.encode_all(texts).to_pylist() == [list(t.encode()) for t in texts]


def test_near_duplicates_form_groups(docs, nothing):
    groups = {(r.doc_id, r.group_id, r.group_size)
              for r in order_minhash.group_near_duplicates(docs).collect()}
    assert {(1, 1, 3), (2, 1, 3), (3, 1, 3), (12, 12, 2), (13, 12, 2)} <= groups
    assert {(4, 4, 1), (7, 7, 1), (8, 8, 1), (9, 9, 1), (14, 14, 1)} <= groups
    assert order_minhash.group_near_duplicates(docs).count() == len(odd_texts())
    kept = order_minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == 1 and not ids[2] and not ids[3] and not ids[13]
    assert ids[11] == 2 and ids[14] == 1
    assert order_minhash.keep_one_of_each(nothing).count() == 0


def altered(text, share, seed):
    """The words with a share of them replaced, each by a word of its own."""
    pick = random.Random(seed)
    places = set(pick.sample(range(len(text)), int(share * len(text))))
    return [f"new{seed}-{i}" if i in places else w for i, w in enumerate(text)]


def test_copies_that_are_alike_only_through_their_original(spark):
    # Each copy keeps 84 % of the original's words, so two copies share only about 70 %.
    original = words(500, 1)
    texts = [original] + [altered(original, 0.16, i) for i in range(1, 61)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    sizes = Counter(r.group_id for r in order_minhash.group_near_duplicates(docs).collect())
    assert sizes[0] >= 59


def test_scattered_changes_are_found(spark):
    texts = [words(200, 1000 + i) for i in range(200)]
    rows = [(2 * i + k, " ".join(t)) for i, text in enumerate(texts)
            for k, t in enumerate((text, altered(text, 0.2, i)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = order_minhash.group_near_duplicates(docs).filter("group_size = 2")
    # About 94 of 100 such pairs are expected to meet.
    assert groups.count() >= 2 * 180


def test_a_bucket_over_many_tasks_stays_linked(spark):
    texts = spark.createDataFrame([(f"k{i:03}", [7, i // 9, i]) for i in range(90)],
                                  "text_key string, sketches array<long>")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = order_minhash.candidate_pairs(texts).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    # Every text meets the one before it, and no pair comes twice.
    assert {(f"k{i:03}", f"k{i + 1:03}") for i in range(89)} <= {(r.a, r.b) for r in pairs}
    assert len(pairs) == len({(r.a, r.b) for r in pairs}) < 90 * 2 * 3


def test_alignment_agrees_with_the_full_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    pick = random.Random(5)
    for _ in range(3000):
        a, b = ([pick.randrange(3) for _ in range(pick.randrange(12))] for _ in range(2))
        limit = pick.randrange(7)
        assert order_minhash.within_distance(a, b, limit) == (distance(a, b) <= limit)


def test_benchmark_matches(spark, docs, nothing):
    passage = words(60, 2)
    items = spark.createDataFrame(
        [(1, " ".join(passage[5:30]).upper()), (2, "漢字"), (3, "not there at all"), (4, None),
         (None, "one, TWO; three"), (5, "")], "item_id long, text string")
    found = benchmark_suffixes.find_benchmark_matches(docs, items)
    rows = {r.doc_id: r for r in benchmark_suffixes.summarise_matches(found).collect()}
    assert (rows[4].n_hit, rows[5].n_hit, rows[10].n_hit, rows[12].n_hit) == (25, 25, 1, 3)
    assert (rows[5].n_items, rows[12].items_sha256) == (1, sha("null"))
    assert rows[7].n_words == 0 and not rows[7].contaminated and not rows[1].contaminated
    longest = {r.doc_id: r.matches for r in found.collect()}[5]
    assert [tuple(m) for m in longest] == [("1", 5, 25)]
    clean = benchmark_suffixes.remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in odd_texts()} - {4, 5, 10, 12, 13}
    assert benchmark_suffixes.find_benchmark_matches(nothing, items).count() == 0


def test_shards_are_even_and_positions_have_no_gaps(spark, docs, nothing):
    sized = slot_sharding.sized_documents(docs)
    used = slot_sharding.slot_bytes(sized)
    owner = slot_sharding.balance(used, 4)
    path = slot_sharding.write_slot_map(spark, run_dir(spark, "slot-map"), 1, owner, used)
    assert slot_sharding.read_slot_map(spark, path) == owner
    placed = slot_sharding.place_documents(sized, spark.read.parquet(path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in odd_texts())
    for shard in {r.shard for r in placed}:
        own = sorted(r.position for r in placed if r.shard == shard)
        assert own == list(range(len(own)))
    assert slot_sharding.sized_documents(nothing).count() == 0


def test_rebalancing_moves_few_slots():
    used = [(slot, 90 + slot % 20) for slot in range(400)]
    before = slot_sharding.balance(used, 4)
    after = slot_sharding.rebalance(used, before, 5)
    loads = Counter()
    for slot, size in used:
        loads[after[slot]] += size
    assert max(loads.values()) - min(loads.values()) <= 220
    moved = [slot for slot in before if before[slot] != after[slot]]
    assert len(moved) <= 90 and all(after[slot] == 4 for slot in moved)


def test_credentials():
    # All credentials here are made up for the test.
    key, value = "AB12CD34EF56GH78", "a1B2c3D4e5" * 4
    text = f'id {key} then {value} at https://api.example.com/v1\n\n{key} alone, password: "hunter2hunter2"'
    kinds = [text[a:b] for _, a, b in credentials.find_spans(text)]
    assert kinds[:3] == [key, value, "https://api.example.com/v1"]
    assert kinds[-1] == 'password: "hunter2hunter2'
    assert credentials.find_spans("see https://example.com and THEREUPON") == []
    assert credentials.find_spans("token:secret is short") == []
    assert credentials.find_spans("é AKIA" + "Z" * 12) == [("access", 2, 18)]
    assert credentials.redact("a " + "0f" * 20 + " b") == "a [secret] b"
    assert credentials.redact(None) is None


def test_credentials_across_a_settings_block():
    # All credentials here are made up for the test.
    key, value = "AB12CD34EF56GH78", "a1B2c3D4e5" * 4
    block = (f"[storage]\naccess_id = {key}\n\n# {'rotated by hand ' * 20}\n"
             f"access_value = {value}\n")
    assert [k for k, *_ in credentials.find_spans(block)] == ["identifier", "value"]
    assert key not in credentials.redact(block) and value not in credentials.redact(block)
    assert credentials.find_spans(block.replace("\n\n", "\n\n\n")) == []
    assert credentials.find_spans(f"The part {key}\n\nand the value {value}.") == []


def test_credentials_of_all_rows(docs, nothing):
    assert credentials.find_credentials(docs).count() == len(odd_texts())
    clean = credentials.redact_credentials(docs)
    # Text 6 is one long hexadecimal string.
    want = [(i, "[secret]" if i == 6 else t, "x", "y") for i, t in odd_texts()]
    assert as_bag(clean.collect()) == as_bag(want)
    assert credentials.redact_credentials(nothing).count() == 0


def test_quality_counts_and_verdicts(spark, docs, nothing):
    good = [f"{' '.join(words(12, s))}.\n{' '.join(words(9, s + 50))}." for s in range(40)]
    # Deliberately broken text, made up for the test.
    junk = ["\n".join(" ".join(w + "###" for w in words(10, s * 9 + k)) for k in range(4))
            for s in range(40)]
    model = quality_crf.fit_line_model(good + junk, [1] * 40 + [0] * 40)
    mixed = spark.createDataFrame([(1, "\n".join(good[:6])), (2, "\n".join(junk[:6])),
                                   (3, "same line here\n" * 30), (4, "# one # two\n\n# one # two")],
                                  "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_crf.judge_quality(mixed, model).collect()}
    assert rows[1].kept and not rows[2].kept and not rows[2].base_failed and rows[3].base_failed
    assert (rows[3].n_words, rows[3].n_dup_lines, rows[3].n_repeat_words) == (90, 29, 90)
    assert (rows[4].n_words, rows[4].word_chars, rows[4].n_symbols, rows[4].n_dup_lines,
            rows[4].n_repeat_words) == (8, 16, 4, 1, 8)
    assert quality_crf.judge_quality(docs, model).count() == len(odd_texts())
    kept = quality_crf.keep_good_documents(docs, model)
    judged = quality_crf.judge_quality(docs, model).filter("kept")
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in judged.collect())
    assert quality_crf.keep_good_documents(nothing, model).count() == 0


def test_viterbi_finds_the_best_labelling():
    import itertools

    import numpy as np
    pick = np.random.default_rng(4)
    for _ in range(200):
        n, moves = int(pick.integers(1, 7)), pick.normal(size=(2, 2))
        content = pick.normal(size=n)
        score = {path: sum(content[i] * y for i, y in enumerate(path))
                 + sum(moves[a, b] for a, b in zip(path, path[1:]))
                 for path in itertools.product((0, 1), repeat=n)}
        first = np.arange(n) == 0
        assert tuple(quality_crf.viterbi(content, first, moves)) == max(score, key=score.get)


def test_toxicity_on_held_out_texts(docs, nothing):
    # "grumpf" and "zorkel" stand for insults.
    def text(seed, toxic):
        own = [f"word{random.Random(seed * 999 + i).randrange(300)}x" for i in range(60)]
        own[20] = own[40] = random.Random(seed).choice(["grumpf", "zorkel"]) if toxic else own[40]
        return " ".join(re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], w) for w in own)

    labels = [i % 4 == 0 for i in range(600)]
    texts = [text(i, y) for i, y in enumerate(labels)]
    model = compression_toxicity.fit_toxicity_model(texts[:450], [int(y) for y in labels[:450]])
    savings = compression_toxicity.Savings(model.toxic, model.ordinary)
    right = sum((sum(a * b for a, b in zip(savings.signs(t), model.weights)) > 0) == y
                for t, y in zip(texts[450:], labels[450:]))
    assert right >= 0.9 * 150
    scores = compression_toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(odd_texts()) and all(0 <= r.score <= 1 for r in scores)
    assert compression_toxicity.score_toxicity(nothing, model).count() == 0


def test_pages_survive_the_archive(spark):
    page = "<p>é" + "x" * 120
    rows = [(5, "http://a", page), (3, "http://b", page), (9, None, page), (1, "u", "short"),
            (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "line\r\nbreak", "y\r\n\r\n" * 40)]
    pages = spark.createDataFrame([(*r, "z") for r in rows],
                                  "page_id long, url string, html string, digest string")
    folder = run_dir(spark, "warc")
    warc_bundles.write_bundles(warc_bundles.mark_revisits(pages), f"{folder}/bundles").write.parquet(
        f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    want = [(i, len((h or "").encode()), sha(h or ""), "revisit" if i in (5, 9) else "response",
             3 if i in (5, 9) else None) for i, _, h in rows]
    assert as_bag(warc_bundles.read_bundles(index).collect()) == as_bag(want)
    for row in index.collect():
        headers, _ = warc_bundles.BundleReader(row.bundle).record(row.frame, row.offset)
        assert headers["WARC-Record-ID"] == f"<urn:page:{row.page_id}>"


def test_texts_with_a_common_passage_are_grouped_like_all_pairs(spark, monkeypatch):
    passage, pick = words(60, 90), random.Random(91)
    texts = [passage + words(90, 100 + i) for i in range(50)]
    for changes in (3, 10, 20):
        for text in texts[:12]:
            copy = list(text)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
            texts.append(copy)
    spread = []
    rare = order_minhash.rare_pair_buckets
    monkeypatch.setattr(order_minhash, "rare_pair_buckets", lambda *a: spread.append(1) or rare(*a))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in order_minhash.group_near_duplicates(docs).collect()}
    root = list(range(len(texts)))
    for b, other in enumerate(texts):
        for a in range(b):
            if root[a] != root[b] and order_minhash.within_distance(texts[a], other, len(other) // 5):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert spread and found == dict(enumerate(root))


def test_texts_alike_mostly_by_a_common_passage_are_linked(spark):
    passage = words(60, 92)
    texts = [passage + words(40, 200 + i) for i in range(200)]
    # Every second word after the passage differs, so no longer piece of their own is left.
    texts += [[w if i < 60 or i % 2 else f"new{n}-{i}" for i, w in enumerate(t)] for n, t in enumerate(texts[:6])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in order_minhash.group_near_duplicates(docs).collect()}
    assert found == {i: i % 200 for i in range(206)}


def test_texts_meet_only_leaders_they_can_be_similar_to(spark):
    text = words(80, 94)
    near = text[:70] + words(10, 95)
    texts = [text, near, *(words(80, 300 + i) for i in range(40))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    # All texts are put into one bucket, where the first one leads.
    members = order_minhash.sketch_texts(docs).selectExpr("doc_id", "1L bucket", "text_key", "n_words", "odd", "text_key root")
    leaders = members.filter("doc_id = 0").selectExpr(
        "bucket", "text_key leader", "n_words leader_words", "odd leader_odd", "root leader_root")
    keys = {hashlib.md5(" ".join(t).encode()).hexdigest() for t in (text, near)}
    assert [{r.a, r.b} for r in order_minhash.met_leaders(members, leaders, 0.8).collect()] == [keys]


def test_similar_texts_share_one_of_their_rarest_pairs():
    pick = random.Random(93)
    for least in (0.8, 0.6, 0.4):
        for _ in range(200):
            text = [pick.randrange(40) for _ in range(pick.randrange(1, 60))]
            copy = list(text)
            for _ in range(int((1 - least) * len(text) + 1e-9)):
                copy[pick.randrange(len(copy))] = pick.randrange(1000, 2000)
            values, offsets = np.array(text + copy, np.uint64), np.array([0, len(text), 2 * len(text)])
            marks, edges = order_minhash.word_pairs(values, offsets, least)
            counts = np.bincount(order_minhash.counted_pairs(marks), minlength=order_minhash.PAIR_BINS)
            one, other = order_minhash.rarest_pairs(marks, edges, counts, least).to_pylist()
            assert set(one) & set(other)


def test_the_last_lines_of_a_long_text_shape_the_line_model():
    good = ["A calm sentence about rivers, towns and the people there.\n" * 80] * 3
    tail = "$$$ ### $$$ ### $$$\n" * 40
    plain = quality_crf.fit_line_model([*good, "BUY $$$ NOW!!!\n" * 80], [1, 1, 1, 0], rounds=20)
    other = quality_crf.fit_line_model([good[0] + tail, *good[1:], "BUY $$$ NOW!!!\n" * 80], [1, 1, 1, 0], rounds=20)
    assert abs(plain.weights - other.weights).max() > 1e-3


def test_without_toxic_labels_no_text_counts_as_toxic(spark, docs):
    for labels in ([], [(1, 0), (3, 0)]):
        known = spark.createDataFrame(labels, "doc_id long, toxic int")
        model = compression_toxicity.learn_toxicity(docs, known)
        assert all(r.score < 0.5 for r in compression_toxicity.score_toxicity(docs, model).collect())


def test_too_long_windows_are_an_error():
    with pytest.raises(ValueError):
        repeats.Symbols(False, 6000, 8)
