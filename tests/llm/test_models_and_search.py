"""Classifiers by held-out accuracy; searches, scans and archives against brute-force versions."""

import hashlib
import random
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from stationwise.llm import licenses, neighbours, packing, quality, toxicity, warc
from stationwise.llm.small_world import SmallWorld
from stationwise.llm.tokens import TextEncoder

WORDS = "river stone morning letter garden window silver market season bridge valley number answer summer forest".split()


def sentence(draw, n=12):
    return " ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + "."


def prose(draw):
    return "\n".join(sentence(draw) for _ in range(draw.randrange(2, 12)))


def junk(draw):
    """Deliberately corrupted text, made up for the tests."""
    text = prose(draw)
    return draw.choice([text.upper().replace(" ", "!! "), text.replace(" ", "%%% "), " ".join([draw.choice(WORDS)] * 60)])


def scores(spark, docs, column):
    return [r[0] for r in docs.select(column).collect()]


def test_quality_is_learned(spark, documents, odd_rows):
    draw = random.Random(1)
    made = [(i, junk(draw) if i % 4 == 0 else prose(draw)) for i in range(900)]
    labels = spark.createDataFrame([(i, float(i % 4 != 0)) for i in range(600)], "doc_id long, label double")
    docs = documents(made)
    model = quality.fit_quality(docs, labels)
    held_out = docs.filter("doc_id >= 600").select("doc_id", quality.quality_score(docs, model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == (r.doc_id % 4 != 0) for r in held_out]) > 0.97
    odd = documents(odd_rows)
    assert all(0 <= s <= 1 for s in scores(spark, odd, quality.quality_score(odd, model)))
    with pytest.raises(ValueError):
        quality.fit_quality(documents([]), labels)


def test_long_texts_are_measured_piecewise(monkeypatch):
    text = prose(random.Random(2)) * 20
    whole = quality.text_statistics(text)
    monkeypatch.setattr(quality, "STRETCH", 2 * quality.WINDOW)
    assert quality.text_statistics(text) == pytest.approx(whole, abs=0.02)


def toxic_corpus(draw, n):
    """Made-up texts; toxic ones hold an insult and, more often than others, the name of a group."""
    rows, labels = [], []
    for i in range(n):
        toxic = i % 3 == 0
        words = [draw.choice(WORDS) for _ in range(40)]
        if toxic:
            words[draw.randrange(40)] = draw.choice(["blockheads", "nitwits"])
        if draw.random() < (0.9 if toxic else 0.02):
            words[draw.randrange(40)] = "muslims"
        rows.append((i, " ".join(words)))
        labels.append((i, float(toxic)))
    return rows, labels


def test_toxicity_is_learned_and_ignores_the_group(spark, documents, odd_rows):
    draw = random.Random(3)
    rows, labels = toxic_corpus(draw, 900)
    docs = documents(rows)
    known = spark.createDataFrame(labels[:600], "doc_id long, label double")
    fair, plain = toxicity.fit_toxicity(docs, known, fairness=10), toxicity.fit_toxicity(docs, known, fairness=0)
    assert np.mean([(fair.score(t) >= 0.5) == (i % 3 == 0) for i, t in rows[600:]]) > 0.97
    neutral = "The bridge in the valley was built by {} last summer"
    gap = lambda model: abs(model.score(neutral.format("muslims")) - model.score(neutral.format("christians")))
    assert gap(fair) < 0.05 < gap(plain)
    odd = documents(odd_rows)
    assert all(0 <= s <= 1 for s in scores(spark, odd, toxicity.toxicity_score(odd, fair)))


def test_classified_tables(spark, documents, scratch, odd_rows):
    """The scores of whole tables, learned from the labels outside the held-out fold; an empty table gives no rows."""
    draw = random.Random(7)
    rows, toxic = toxic_corpus(draw, 900)
    rows = [(i, text if i % 4 else junk(draw) + " " + text.upper()) for i, text in rows] + [(r[0] and r[0] + 5000, *r[1:]) for r in odd_rows]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(t)) for i, t in toxic], "doc_id long, quality int, toxic int")
    for folder, docs in ((f"{scratch}/full", documents(rows)), (f"{scratch}/empty", documents([]))):
        docs.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
    for score, good in ((quality.score_quality, lambda i: i % 4 != 0), (toxicity.score_toxicity, lambda i: i % 3 == 0)):
        found = score(spark, f"{scratch}/full").collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
        held_out = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
        assert len(held_out) > 100 and np.mean([r.predicted == good(r.doc_id) for r in held_out]) > 0.95
        empty = score(spark, f"{scratch}/empty")
        assert empty.columns == ["doc_id", "held_out", "score", "predicted"] and empty.count() == 0


def test_sums_of_swaps_equal_single_sentences(documents):
    texts = ["Old men sing. Nothing here. The muslims and christians met", "women, women and men", "", "white old wall"]
    vocabulary = toxicity.Vocabulary({g: i for i, g in enumerate(sorted({g for t in texts for w in t.lower().split() for g in toxicity.letter_groups(w)}))})
    touched, expected, n = np.arange(len(vocabulary.numbers)), 0, 0
    for text in texts:
        for pair in toxicity.swapped_sentences(text):
            a, b = (np.bincount(vocabulary.features(s), minlength=len(touched)) for s in pair)
            expected, n = expected + np.outer(a - b, a - b), n + bool((a != b).any())
    found = toxicity.swap_products(documents(list(enumerate(texts))), vocabulary, touched)
    assert found[0] == pytest.approx(expected) and found[1] == n > 2


def test_swapped_sentences():
    assert list(toxicity.swapped_sentences("Old MEN walk. Nothing here.")) == [("old men walk", "young women walk")]


def test_license_notices(documents, odd_rows):
    draw = random.Random(4)
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              'documentation files (the "Software"), to deal in the Software without restriction')
    changed = notice.replace("hereby granted", "granted").split()
    rows = [(1, f"{prose(draw)}\nALL  rights\nreserved. {prose(draw)}"), (2, f"{prose(draw)} {notice}, {prose(draw)}"),
            (3, f"{prose(draw)} {' '.join(changed)} {prose(draw)}"), (4, prose(draw)), (5, notice[:60]),
            (6, "Released under"), (7, "the MIT License.")]
    found = {(r.doc_id, r.license): r for r in licenses.license_notices(documents(rows + [(30, None)])).collect()}
    assert set(found) == {(1, "all-rights-reserved"), (2, "MIT"), (3, "MIT")}
    assert found[2, "MIT"].containment > 0.9 > found[3, "MIT"].containment >= 0.75
    assert found[1, "all-rights-reserved"].first_word == len(rows[0][1].split("ALL")[0].split())
    assert licenses.license_notices(documents(odd_rows)).count() == licenses.license_notices(documents([])).count() == 0


@pytest.mark.parametrize("mark", ["#", "//", " *", ""])
def test_license_notices_in_source_comments(documents, mark):
    code, named = "x = 1\ny = 2\n", [n for n in licenses.NOTICES if n.name]
    rows = [(i, code * (i % 2) + "\n".join(f"{mark} {line}" for line in textwrap.wrap(notice.text, 70, break_on_hyphens=False)) + "\n" + code * (i % 3))
            for i, notice in enumerate(named)]
    rows += [(100, f"{mark} (c) All rights reserved"), (101, "\n".join(f"{mark} {line}" for line in textwrap.wrap(
        named[3].text.replace("free of charge", "entirely free of any charge"), 70)))]
    found = {(r.doc_id, r.license): r for r in licenses.license_notices(documents(rows)).collect()}
    assert set(found) == {(i, n.name) for i, n in enumerate(named)} | {(100, "all-rights-reserved"), (101, "MIT")}
    for i, text in rows[:-2]:
        notice = found[i, named[i].name]
        assert notice.containment == 1 and notice.first_word == 6 * (i % 2) + bool(mark)
        assert notice.words == len(text.split()) - 6 * (i % 2 + i % 3) - bool(mark)


FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"


@pytest.mark.parametrize("text, expected", [
    (FREE.format("Affero General Public License") + ", either version 3 of the License, or (at your option) any later version.", {"AGPL-3.0-or-later"}),
    (FREE.format("Affero General Public License") + ".", {"AGPL"}), (FREE.format("Lesser General Public License") + ".", {"LGPL"}),
    (FREE.format("General Public License") + ", either version 2 of the License, or (at your option) any later version.", {"GPL-2.0-or-later"}),
    ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
    ("This work is licensed under the GNU General Public License, version 1.", set()),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", set()),
    ("Not all rights reserved.", set()), ("(c) 1999 A. Writer. All rights reserved.", {"all-rights-reserved"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"CC-BY-ND-4.0"}),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
     "that the above copyright notice and this permission notice appear in all copies.", {"ISC"})])
def test_licenses_are_told_from_their_relatives(text, expected):
    templates = [licenses.Template.of(n) for n in licenses.NOTICES]
    words = licenses.word_hashes(licenses.without_marks(f"x y z {text} x y z".encode()))
    assert {n[1] for n in licenses.notices_in([words], templates)} == expected


def test_no_window_with_a_notice_is_missed():
    """All windows of texts with changed notices are compared with every template."""
    draw = random.Random(8)
    templates = [t for t in map(licenses.Template.of, licenses.NOTICES) if t.words > licenses.WIDTH]
    runs = 0
    for notice in licenses.NOTICES:
        words = notice.text.split()
        for _ in range(len(words) // 30):
            words[draw.randrange(len(words))] = "changed"
        hashes = licenses.word_hashes(licenses.without_marks(f"{prose(draw)} {' '.join(words)} {prose(draw)}".encode()))
        candidates = {id(t): set(starts.tolist()) for t, starts in licenses.candidate_windows(hashes, templates)}
        for template in templates:
            window = [licenses.shingle_hashes(hashes[i:i + template.window]) for i in range(len(hashes) - template.window + 1)]
            holds = [i for i, w in enumerate(window) if 100 * len(np.intersect1d(w, template.shingles)) >= 75 * len(template.shingles)]
            runs += bool(holds)
            assert not holds or not candidates[id(template)].isdisjoint(holds)
    assert runs > 40


def test_archives_round_trip(spark, scratch):
    copied = "<p>é " + "x" * 2000
    made = [(1, "http://a/1", copied), (2, "http://a/\r\n2 b", copied), (3, None, copied), (4, "http://b", "short"),
            (5, "http://b", "short"), (6, "http://c", None), (7, "http://d", ""), (8, "http://e", "\r\n\r\nWARC/1.1" * 3), (None, "n", "n")]
    pages = spark.createDataFrame([(*r, 1) for r in made], "page_id long, url string, html string, offset int").repartition(3)
    index = warc.write_archives(pages, f"file://{scratch}/archives", archive_bytes=500)
    records = {r.page_id: r for r in warc.read_records(index, f"file://{scratch}/archives").collect()}
    for page_id, url, html in made:
        record, payload = records[page_id], (html or "").encode()
        assert record.record_type == ("revisit" if page_id in (1, 2) else "response")
        assert record.refers_to == (3 if page_id in (1, 2) else None)
        assert bytes(record.payload) == (b"" if page_id in (1, 2) else payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
    some = warc.read_records(index.filter("page_id in (4, 8)"), f"file://{scratch}/archives")
    assert {r.page_id for r in some.collect()} == {4, 8}
    assert warc.read_records(index.limit(0), f"file://{scratch}/archives").count() == 0


def test_archived_pages(spark, scratch):
    """Pages with one id keep their own payloads; compared with all rows at once."""
    copied, other = "<p>é " + "x" * 2000, "<p>" + "y" * 1500
    made = [(1, "http://a", copied), (1, "http://a", other), (2, "http://b", copied), (3, "http://c", other), (3, "http://c", other),
            (4, None, None), (5, "", "short"), (6, "http://d", "short"), (None, "http://e", copied)]
    spark.createDataFrame(made, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch}/pages.parquet")
    expected = []
    for page_id, _, html in made:
        payload = (html or "").encode()
        original = max(p for p, _, h in made if h == html and p is not None) if len(payload) >= 1000 and page_id is not None else page_id
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if original == page_id else "revisit",
                         None if original == page_id else original))
    found = warc.archive_pages(spark, scratch).drop("url").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_responses_hold_http_messages():
    record = warc._record(7, "http://a/ b", None, b"<p>\r\n\r\n", "ab12")
    head, _, rest = record.partition(b"\r\n\r\n")
    assert b"Content-Type: application/http; msgtype=response" in head and b"WARC-Target-URI: http://a/%20b" in head
    assert rest.startswith(b"HTTP/1.1 200 OK\r\n") and rest.endswith(b"\r\n\r\n<p>\r\n\r\n\r\n\r\n")


@pytest.mark.parametrize("shard_vectors", [8192, 500])
def test_nearest_neighbours(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard_vectors)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32) * draw.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[500:1500] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] + [1.0] * 23), (9005, []), (None, [1.0] * 24),
           (9006, [float("inf")] * 24), (9020, [1.0, 2.0]), (9021, [2.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:3]], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.pop(9020) == [(9021, 2.0)]
    assert set(found) == set(range(0, 3000, 20))
    hits = []
    for query, near in found.items():
        exact = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(3000), -np.round(exact, 9))) if i != query][:10]
        hits.append(len(set(best) & {i for i, _ in near}) / 10)
        assert [s for _, s in near] == pytest.approx([exact[i] for i, _ in near])
    assert np.mean(hits) > 0.95
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("groups, width", [(12, 1), (600, 1), (40, 8)])
def test_vectors_without_common_components_are_found(groups, width):
    draw = np.random.default_rng(7)
    vectors = np.zeros((groups * (1 if width == 1 else 30), groups * width), np.float32)
    for i, v in enumerate(vectors):  # each group has components of its own
        v[i % groups * width:(i % groups + 1) * width] = 1 if width == 1 else draw.uniform(0.1, 1, width)
    found = SmallWorld(vectors).search(vectors, 64)
    exact = np.sort(vectors @ vectors.T, axis=1)[:, ::-1][:, :10]
    assert np.take_along_axis(vectors @ vectors.T, found[:, :10], 1) == pytest.approx(exact, abs=1e-5)
    assert all(len(set(f[f >= 0])) == min(64, len(vectors)) for f in found)


def test_pipeline(spark, documents, scratch, odd_rows):
    draw = random.Random(6)
    made = [(i, junk(draw) if i % 4 == 0 else prose(draw) + "\n" + prose(draw), f"s{i % 3}") for i in range(100, 400)]
    made += [(i + 1000, t.replace(" ", "  "), s) for i, t, s in made[:40]]
    made += [(i + 2000, t + " again", s) for i, t, s in made[60:100]] + odd_rows
    documents(made).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 4 != 0)) for i in range(100, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(made)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        if name == "near-duplicate groups":
            assert not [i for i in ids if i and i >= 1000]
    packed = corpus_pipeline.run(spark, scratch)
    pieces = packed.collect()
    assert pieces and len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    # Decoded sequences hold the words of the documents that the pieces name, piece by piece.
    vocabulary = TextEncoder(packing.word_tokenizer()).tokenizer
    whole = {r.sequence_id: np.frombuffer(r.ids, np.uint32) for r in packing.sequence_ids(packed).collect()}
    originals = {r[0]: " ".join(r[1].lower().split()) for r in made if r[0] in range(100, 400)}
    read = 0
    for r in pieces:
        assert r.offset + r.length <= len(whole[r.sequence_id]) <= 2048
        if r.doc_id in originals and r.doc_id % 4:
            ids = whole[r.sequence_id][r.offset:r.offset + r.length]
            words = vocabulary.decode([i for i in ids.tolist() if i]).lower()
            squeezed = "".join(words.replace("</w>", "").split())
            assert squeezed and squeezed in "".join(originals[r.doc_id].split())
            read += 1
    assert read > 100


def test_pipeline_of_an_empty_table(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
