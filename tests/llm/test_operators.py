"""Training-data operators on small tables with odd rows, against brute force and round trips."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import (byte_bpe, chat, license_templates, licenses, max_score, mixing, nearest,
                          repeats, resampling, simhash, toxicity)
from reelrank.llm.jobs import rank_file, scan_page_licenses
from reelrank.llm.tiles import usable_vectors

DOCS = "doc_id long, text string, source string, ids string, copy string, fingerprint string"


def documents(spark, texts, source="s"):
    """Rows with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, source, "x", "x", "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    passage = "".join(random.Random(1).choices("abcdefghij klmnop é", k=300))
    return [None, "", " ", "one", "one", "Tag <|end|> 漢字 🎉 don't", passage, "x" + passage + "é",
            "y" * 30_000, passage[:150]]


def test_byte_bpe_equals_tiktoken_and_round_trips(spark, odd_texts):
    codec = byte_bpe.share_codec(spark, rank_file())
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, odd_texts), codec), codec).collect()
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(rank_file()))
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert len(rows) == len(odd_texts)


def test_repeats_equal_brute_force(spark, odd_texts):
    rows = repeats.remaining_bytes(repeats.mark_repeats(documents(spark, odd_texts))).collect()
    data = {i: (t or "").encode() for i, t in enumerate(odd_texts)}
    strings = [d[i:i + 200] for d in data.values() for i in range(len(d) - 199)]
    counts = {s: 0 for s in strings}
    for s in strings:
        counts[s] += 1
    for row in rows:
        own = data[row.doc_id]
        cut = {j for i in range(len(own) - 199) if counts[own[i:i + 200]] > 1
               for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(own) if i not in cut)
    assert repeats.cut_repeats(documents(spark, odd_texts)).count() == len(odd_texts)


def test_crowded_anchors_give_the_same_spans(spark, odd_texts, monkeypatch):
    docs = documents(spark, odd_texts)
    wanted = {r.doc_id: r.spans for r in repeats.mark_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MOST_STRETCHES", 1)
    assert {r.doc_id: r.spans for r in repeats.mark_repeats(docs).collect()} == wanted


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(30)]
    prints = {b ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 3)))
              for b in base for _ in range(8)}
    signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")

    def components(links):
        label = {s: s for s in signed}
        for _ in signed:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3]
    for limit in (1_000_000, 3):
        links = [(r.a, r.b) for r in simhash.fingerprint_links(table, 3, limit).collect()]
        assert components(links) == components(near)


def test_simhash_odd_texts(spark, odd_texts):
    docs = documents(spark, odd_texts)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == 3
    assert sorted(simhash.keep_one_per_group(docs).columns) == sorted(docs.columns)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_delivered_twice_outlive_the_cut_of_repeats(spark):
    """The texts are random words made up for the test."""
    draw = random.Random(4)
    first, second, third, fourth = (
        " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(4))
    docs = spark.createDataFrame(
        [(1, first, "a"), (1, first, "a"), (1, first, "b"),  # one document, delivered three times
         (2, first, "a"), (2, second, "a"),  # one id with a copy and a text of its own
         (None, third, "a"), (None, third, "a"), (None, first, "a"), (None, fourth, "a")],
        "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    left = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted(
        [(1, first), (2, second), (0, third), (0, fourth)])


def test_mixing_reaches_the_weights(spark):
    docs = documents(spark, ["word"] * 4000, "big").union(documents(spark, ["word"] * 500, "small"))
    mix = mixing.mix_sources(docs, weights={"big": 1, "small": 1})
    sizes = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 2250) < 250 and abs(sizes["small"] - 2250) < 250
    assert mix.collect() == mixing.mix_sources(docs, weights={"big": 1, "small": 1}).collect()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_vector_searches_equal_brute_force(spark):
    values = np.random.default_rng(3).standard_normal((300, 16))
    values[7] = values[9]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [
        (900, None), (901, [float("nan")] * 16), (902, [1.0, None]), (903, []), (904, [1.0, 2.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    asked = vectors.filter("vec_id % 20 = 0")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x)))
    ints = np.floor(256 * values).astype(int)
    found = {}
    for r in max_score.exact_top_k(whole, whole.filter("vec_id % 20 = 0"), 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    near = nearest.nearest_neighbours(vectors, asked, 10).collect()
    for q in range(0, 300, 20):
        scores = ints @ ints[q]
        order = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:5]
        assert found[q] == [(i, scores[i]) for i in order]
        away = np.sqrt(np.square(values - values[q]).sum(axis=1))
        nearest_ids = [i for i in np.lexsort([np.arange(300), away]) if i != q][:10]
        hits += len({r.vec_id for r in near if r.query_id == q} & set(nearest_ids))
    assert hits >= 0.9 * 150 and len([r for r in near if r.query_id < 300]) == 150


def test_nearest_copies_beyond_the_sample(spark, monkeypatch):
    """A single query with many exact copies gets those of smallest id, in the sample or not."""
    monkeypatch.setattr(nearest, "SAMPLE_ROWS", 1024)
    values = np.random.default_rng(6).standard_normal((4000, 64))
    values[:800] = values[3999] = values[0]
    vectors = usable_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, v array<double>"), "vec_id", "v")
    found = nearest.nearest_neighbours(vectors, vectors.filter("vec_id = 3999"), 10).orderBy("rank")
    assert [(r.vec_id, r.score) for r in found.collect()] == [(i, 0.0) for i in range(10)]


def test_dialogue_from_each_side(spark):
    """The turns are made up for the test."""
    turns = spark.createDataFrame(
        [(1, 1, "bob", "hi <|end|>"), (1, 0, "ann", "hello"), (1, 0, "ann", "hello"),
         (1, None, None, None), (1, 2, "system", "rules")],
        "conv_id long, turn int, role string, text string")
    parts = chat.render_perspectives(turns)
    assert parts.count() == 4  # turns without a number are a part of their own
    rows = {r.speaker: r for r in parts.filter("part = 0").collect()}
    assert set(rows) == {"ann", "bob"}
    assert rows["ann"].text.startswith("<|assistant|>\nhello<|end|>\n<|user name=bob|>\nhi < |end|>")
    assert [rows["ann"].text[s.start:s.end] for s in rows["ann"].learned] == ["hello<|end|>\n"]


def test_licences_are_found_and_inherited(spark):
    """The files are made up for the test."""
    files = spark.createDataFrame(
        [(1, "a/LICENSE", "Released under the MIT License"), (2, "a/b/c.txt", "text"),
         (3, "a/b/d.txt", "code\nLicensed under CC BY-NC 4.0."), (4, "z/e.txt", None), (5, None, "text")],
        "id long, path string, text string")
    rows = {r.id: (r.license, r.declared_in) for r in licenses.scan_licenses(files, "id").collect()}
    assert rows == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("CC-BY-NC-4.0", None), 4: (None, None),
                    5: (None, None)}


def test_licence_texts_headers_and_close_variants(spark):
    """Whole licence texts and usual headers; names and paths are made up for the test."""
    def whole(name):
        with open(f"{license_templates.FOLDER}/{name}.txt", encoding="utf-8") as text:
            return "Copyright (c) 2019 Ann Example. All rights reserved.\n\n" + text.read()

    mit = "The MIT License (MIT)\n\nCopyright (c) 2019 Ann Example\n\n" + license_templates.MIT
    bsd = license_templates.BSD_START + "\n\n" + license_templates.BSD_END
    regents = (license_templates.BSD_START + license_templates.BSD_THIRD + license_templates.BSD_END) \
        .replace("copyright holder", "University").replace("COPYRIGHT HOLDERS", "REGENTS")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n"
           " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
           " * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n\nint main() {}\n")
    gnu = license_templates.GNU_HEADER.replace("\n", "\n# ")
    wanted = {
        ("mit/LICENSE", mit): "MIT", ("mit/src/a.py", "code"): "MIT", ("bsd/LICENSE", bsd): "BSD-2-Clause",
        ("bsd3/LICENSE", regents): "BSD-3-Clause", ("apache/LICENSE", whole("Apache-2.0")): "Apache-2.0",
        ("gpl2/COPYING", whole("GPL-2")): "GPL-2.0", ("gpl3/COPYING", whole("GPL-3")): "GPL-3.0",
        ("lgpl/COPYING", whole("LGPL-3")): "LGPL-3.0", ("lgpl2/COPYING", whole("LGPL-2.1")): "LGPL-2.1",
        ("own/LICENSE", "You may not copy this software. All rights are with the owner."): None,
        ("x/a.c", mpl): "MPL-2.0", ("x/b.c", "// SPDX-License-Identifier: MIT\nint x;"): "MIT",
        ("x/c.c", "/* SPDX-License-Identifier: GPL-2.0-only OR Zlib */"): "GPL-2.0-only OR Zlib",
        ("x/d.py", "# " + gnu.format(name="GNU General Public License", version="2")): "GPL-2.0",
        ("x/e.py", "# " + gnu.format(name="GNU Lesser General Public License", version="3")): "LGPL-3.0",
        ("x/f", "Licensed under CC BY 4.0"): "CC-BY-4.0", ("x/g", "Licensed under CC BY-SA 3.0."): "CC-BY-SA-3.0",
        ("x/h", "Licensed under the GNU General Public License, version 2"): "GPL-2.0",
        ("x/i", "This work is licensed under the GNU Affero General Public License, version 3."): "AGPL-3.0",
        ("x/j", "Released under the Zlib License"): None}
    files = spark.createDataFrame([(i, *file) for i, file in enumerate(wanted)],
                                  "id long, path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(files, "id").collect()}
    assert found == {path: license for (path, _), license in wanted.items()}


def test_linked_licence_names_on_pages(spark, scratch):
    """The pages are made up for the test."""
    link = '<p>Licensed under <a rel="license" href="https://example.org">CC <b>BY</b> 4.0</a></p>'
    spark.createDataFrame([(1, "https://example.org/a", f"<html><body><p>Text</p>{link}<p>More</p>"),
                           (2, "https://example.org/b", "<p>Licensed under</p><p>CC BY 4.0</p>")],
                          "page_id long, url string, html string") \
        .write.parquet(f"{scratch}/linked/pages.parquet")
    found = {r.page_id: r.license for r in scan_page_licenses(spark, f"{scratch}/linked").collect()}
    assert found == {1: "CC-BY-4.0", 2: None}


def test_quality_and_toxicity_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(sf01 + "/documents.parquet")
    labels = spark.read.parquet(sf01 + "/labels.parquet")
    drawn = resampling.resample(docs, labels.filter("quality = 1"), 0.8)
    assert drawn.count() == -(-docs.count() * 8 // 10)
    kept = labels.join(drawn, "doc_id", "left_semi").groupBy("quality").count().collect()
    assert {r.quality: r["count"] for r in kept}.get(0, 0) < 0.3 * labels.filter("quality = 0").count()
    detector = toxicity.fit_detector(docs, labels.filter("doc_id % 4 > 0"))
    scored = toxicity.add_toxicity(docs, detector).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    means = {r.toxic: r.m for r in scored.groupBy("toxic").agg(F.avg("toxicity").alias("m")).collect()}
    assert means[1] > means[0]
