"""Operators that compare, mix and pack documents, against brute-force versions."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationwise.llm import exact_dedup, mixing, packing, similarity_join, token_counts, tokens
from stationwise.llm.components import connected_components
from stationwise.llm.trie import join_groups, meeting_blocks

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_exact_dedup_matches_brute_force(documents, odd_rows):
    rows = {(r.doc_id, r.text_sha256): r for r in exact_dedup.deduplicate(documents(odd_rows)).collect()}
    groups = {}
    for doc_id, text, *_ in odd_rows:
        digest = hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((doc_id is None, -len(text or ""), doc_id))
    for (doc_id, digest), row in rows.items():
        assert row.group_size == len(groups[digest])
        assert row.keep_id == min(groups[digest], key=lambda g: (g[0], g[1], g[2] or 0))[2]
        assert row.kept == (row.keep_id == doc_id)
    assert len(rows) == len({(r[0], r[1]) for r in odd_rows})


def test_one_row_of_each_text_stays(spark, documents):
    rows = [(1, "a b"), (1, "a  b"), (1, "a b"), (2, "ab"), (None, "c"), (None, " c"), (3, None), (4, " ")]
    kept = exact_dedup.keep_distinct(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, "a  b"), (None, " c"), (4, " ")], key=str)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index")]


def test_exact_dedup_remembers_earlier_batches(documents, scratch):
    folder = f"{scratch}/index"
    first = exact_dedup.deduplicate(documents([(1, "a b"), (2, "c")]), folder, buckets=4)
    assert {r.doc_id for r in first.filter("kept").collect()} == {1, 2}
    again = exact_dedup.deduplicate(documents([(1, "a b"), (3, "a  b  "), (4, "new")]), folder, buckets=4)
    assert {r.doc_id: (r.keep_id, r.kept) for r in again.collect()} == {1: (1, True), 3: (1, False), 4: (4, True)}


def test_exact_dedup_remembers_under_other_shuffle_partitions(spark, documents, scratch):
    folder, texts = f"{scratch}/index", [(i, f"text {i}") for i in range(60)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, expected in ((5, 60), (12, 0), (3, 0)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            again = documents([(i + 100 * partitions, t) for i, t in texts])
            assert exact_dedup.keep_distinct(again, folder).count() == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with pytest.raises(ValueError):
        exact_dedup.deduplicate(documents(texts), folder, buckets=7)


def brute_components(rows, percent=75):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def near_copies(seed, n):
    """Chains of edited texts whose similarity lies around the limit."""
    draw = random.Random(seed)
    rows, text = [], []
    for doc_id in range(n):
        if doc_id % 12 == 0:
            text = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 8, 40, 200]))]
        source = list(text)
        for _ in range(draw.randrange(max(2, len(text) // 25))):
            source[draw.randrange(len(source))] = f"e{draw.randrange(10**6)}"
        rows.append((doc_id, " ".join(source)))
        text = source if draw.random() < 0.5 else text
    return rows


@pytest.mark.parametrize("tree_shingles", [4_000_000, 500])
def test_similarity_join_matches_brute_force(documents, monkeypatch, tree_shingles):
    monkeypatch.setattr(similarity_join, "TREE_SHINGLES", tree_shingles)
    rows = near_copies(1, 240)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similarity_components(documents(rows)).collect()}
    assert found == brute_components(rows)


def test_large_families_stay_in_small_trees(documents, monkeypatch):
    rows = []
    for first, common in ((0, 40), (1000, 80)):  # texts that share a passage, but are not similar, and two near copies
        passage = [f"p{first}_{i}" for i in range(common)]
        rows += [(first + d, " ".join(passage + [f"u{first + d}_{i}" for i in range(100 - common)])) for d in range(150)]
        rows += [(first + 500 + d, f"{rows[-1 - 9 * d][1]} again") for d in range(2)]
    largest, join = [], similarity_join.join_in_trees

    def measured(blocks, width, percent):
        held = blocks.groupBy("family", "part").agg(F.sum(F.size(F.split("text", " "))).alias("held"))
        largest.append(held.agg(F.max("held")).first()[0] or 0)
        return join(blocks, width, percent)

    monkeypatch.setattr(similarity_join, "TREE_SHINGLES", 3000)
    monkeypatch.setattr(similarity_join, "join_in_trees", measured)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similarity_components(documents(rows)).collect()}
    assert found == brute_components(rows)
    assert len(largest) == 3 and max(largest) < 2 * 3000


def test_similarity_join_of_odd_rows(documents, odd_rows):
    found = similarity_join.similarity_components(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert all(by_id[i].component_id == i and by_id[i].n_shingles == 0 for i in (1, 2, 3))
    assert by_id[7].component_id == 6 and by_id[4].n_shingles == 1
    kept = [r.doc_id for r in similarity_join.keep_one_of_each(documents(odd_rows)).collect()]
    assert sorted(i for i in kept if i is not None) == [1, 2, 3, 4, 5, 6, 8, 9] and kept.count(None) == 2


def test_prefix_tree_joins_like_all_pairs():
    draw = np.random.default_rng(2)
    for _ in range(200):
        base = draw.integers(0, 40, draw.integers(1, 30)).astype(np.uint64)
        sets = [np.unique(np.where(draw.random(len(base)) < 0.15, draw.integers(0, 60, len(base)).astype(np.uint64), base))
                for _ in range(draw.integers(2, 12))]
        groups = join_groups(sets, np.arange(len(sets)), 75)
        expected = np.arange(len(sets))
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b])):
                expected[expected == expected[b]] = expected[a]
        same = lambda g: {(a, b) for a in range(len(g)) for b in range(len(g)) if g[a] == g[b]}
        assert same(groups) == same(expected)


def test_chained_sets_are_not_all_searched():
    """Each set shares elements with the next ones, few are similar; blocks stay small and every link is found."""
    sets = [np.arange(7 * i, 7 * i + 10, dtype=np.uint64) for i in range(20_000)]
    copies = range(50, 20_000, 97)
    for i in copies:
        sets[i] = np.sort(np.append(sets[i - 50][:9], np.uint64(10 ** 9 + i)))
    assert max(map(len, meeting_blocks(sets, 75))) <= 4
    groups = join_groups(sets, np.arange(len(sets)), 75)
    assert len(np.unique(groups)) == len(sets) - len(copies)
    assert all(groups[i] == groups[i - 50] for i in copies)


def test_connected_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_targets_match_resharing_the_excess(spark):
    sizes = {"a": 1000, "b": 10, "c": 400, "d": 4000, None: 90, "é": 5, "z": 700}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in sizes)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
        open_ = {s for s in sizes if target[s] < 2 * sizes[s]}
    assert got == pytest.approx(target)


def test_mix_takes_what_the_targets_ask(documents):
    draw = random.Random(4)
    rows = [(i, " ".join("w" for _ in range(draw.randrange(300))), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = documents(rows)
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=2 * mixing.BLOCK_WORDS)
    assert sorted(found, key=lambda r: r[0]) == sorted(mixing.mix(docs).collect(), key=lambda r: r[0])
    texts = mixing.mixed_documents(docs)
    assert texts.columns == docs.columns
    words = {}
    for row in texts.collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(WORD.findall(row.text))
        assert row.n_chars == len(row.text)
    assert words == {r.doc_id: r.taken for r in found if r.taken}


def test_mixed_texts_have_no_holes(documents):
    rows = [(i, " ".join(f"d{i}w{n}" for n in range(700)), "ab"[i % 2]) for i in range(40)]
    originals, docs = {r[0]: r[1] for r in rows}, documents(rows)
    found = mixing.mixed_documents(docs).collect()
    assert all(r.text in originals[r.doc_id] for r in found)
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    assert {i: sum(len(r.text.split()) for r in found if r.doc_id == i) for i in taken} == taken


def test_mix_fills_its_shards(documents, monkeypatch):
    """Every slot is filled once, by neighbouring words of one source, and the words taken are those in the slots."""
    monkeypatch.setattr(mixing.mix_slots, "__defaults__", (mixing.BLOCK_WORDS, 20))
    found = mixing.mix(documents([(i, "w " * (i % 90), "abc"[i % 3]) for i in range(600)])).collect()
    slots = {}
    for row in found:
        assert row.taken == sum(p.words for p in row.places)
        for p in row.places:
            assert p.skip + p.words <= row.size
            slots.setdefault((p.shard, p.slot), []).append((row.source, p.words))
    assert sorted(slots) == [(i // 20, i % 20) for i in range(len(slots))] and len(slots) > 300
    assert all(len({source for source, _ in parts}) == 1 and sum(n for _, n in parts) <= mixing.BLOCK_WORDS for parts in slots.values())
    shares = [sum(slots[k][0][0] == "a" for k in slots if k[0] == shard) / 20 for shard in range(len(slots) // 20)]
    assert len(set(shares)) > 3 and np.mean(shares) == pytest.approx(0.5, abs=0.2)


def test_mix_of_odd_rows_and_of_nothing(documents, odd_rows):
    rows = odd_rows + [(30, None, "blank"), (31, " ", "blank"), (32, "a b c", "twice"), (32, "a b c", "twice")]
    found = mixing.mix(documents(rows)).collect()
    assert len(found) == len(rows)
    assert [r.taken for r in found if r.source == "blank"] == [0, 0]
    assert [r.source_size for r in found if r.source == "twice"] == [6, 6]
    assert mixing.mixed_documents(documents(rows)).filter("text = ''").count() == 0
    assert mixing.mix(documents([])).count() == mixing.mixed_documents(documents([])).count() == 0


TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json")]
TEXTS = ["a  b\n\n c\xa0 d", "!\x1c? x\x85y  z", "don't  <|endoftext|> IT'S ΟΣ İx é 'sx ''s 5's ²'s\r\n", "", "   ",
         "12 345 a\n" * 3, "　 \n　a", "A_b-c 中文 да!"]


@pytest.mark.parametrize("file", TOKENIZERS)
def test_encoding_by_parts_equals_encoding_whole(file):
    encoder = tokens.TextEncoder(file, remember=5)
    for text in TEXTS:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False)
        assert np.frombuffer(encoder.ids(text), np.uint32).tolist() == whole.ids
        assert encoder.spans(text).tolist() == [list(o) for o in whole.offsets]


def best_fit_sequences(lengths, capacity):
    """Best-fit-decreasing piece by piece; how many sequences it opens."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - length)
        else:
            room.append(capacity - length)
    return len(room)


def test_plan_equals_best_fit_piece_by_piece():
    draw = random.Random(5)
    for _ in range(60):
        capacity = draw.randrange(5, 60)
        lengths = [draw.randrange(1, capacity + 1) for _ in range(draw.randrange(1, 200))]
        plan = packing.plan_best_fit({n: lengths.count(n) for n in lengths}, capacity)
        used = {first + (rank - start) // each for _, start, end, first, each, _ in plan for rank in range(start, end)}
        assert len(used) == best_fit_sequences(lengths, capacity)


def test_packed_sequences_hold_every_token(documents, odd_rows):
    pieces = packing.token_pieces(documents(odd_rows), TOKENIZERS[0], capacity=64, keep_ids=True)
    packed = packing.pack(pieces, capacity=64)
    rows, sequences = packed.collect(), {r.sequence_id: bytes(r.ids) for r in packing.sequence_ids(packed).collect()}
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)] == bytes(row.ids)
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in rows)
    assert all(len(s) <= 4 * 64 for s in sequences.values())
    encoder = tokens.TextEncoder(TOKENIZERS[0])
    whole = sorted(encoder.ids(r[1] or "") + bytes(4) for r in odd_rows if r[0] in (1, 4, 8, 9))
    parts = {}
    for row in sorted(rows, key=lambda r: r.piece):
        if row.doc_id in (1, 4, 8, 9):
            parts[row.doc_id] = parts.get(row.doc_id, b"") + bytes(row.ids)
    assert sorted(parts.values()) == whole
    assert packing.pack(packing.token_pieces(documents([]), TOKENIZERS[0])).count() == 0


@pytest.mark.parametrize("rule", ["first", "largest", "share"])
def test_token_attribution_matches_brute_force(rule):
    draw = np.random.default_rng(6)
    for _ in range(100):
        cuts = np.unique(draw.integers(0, 60, 14))
        spans = np.column_stack([cuts[:-1], cuts[1:]])
        marks = np.unique(draw.integers(0, 60, 8))
        sections = marks[: len(marks) // 2 * 2].reshape(-1, 2)
        expected = np.zeros(len(sections))
        for start, end in spans:
            overlap = [max(0, min(end, e) - max(start, s)) for s, e in sections]
            if sum(overlap):
                if rule == "share":
                    expected += np.array(overlap) / (end - start)
                else:
                    expected[next(i for i, o in enumerate(overlap) if o) if rule == "first" else int(np.argmax(overlap))] += 1
        assert token_counts.attribute(spans, sections, rule) == pytest.approx(expected)


def test_line_tokens_of_odd_rows(documents, odd_rows):
    rows = token_counts.section_tokens(documents(odd_rows + [(20, "one two\n\nthree")]), TOKENIZERS[1]).collect()
    assert [(r.start, r.end, r.tokens) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == 20] == [(0, 7, 2), (9, 14, 1)]
    assert not [r for r in rows if r.doc_id in (1, 2)]
