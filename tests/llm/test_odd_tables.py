"""Empty tables, clashing columns and the whole corpus pipeline; draws and fingerprints by brute force."""

import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import (alignment, byte_bpe, chat, credentials, licenses, max_score, mixing, nearest,
                          repeats, resampling, simhash, toxicity)
from reelrank.llm.jobs import rank_file, tokenizer_file
from reelrank.llm.tiles import usable_vectors

DOCS = ("doc_id long, text string, source string, lang string, n_chars long, "
        "toxicity string, spans string, copy string, ids string")
INSULTS = ["blockhead", "nitwit", "dunce"]


def rows_of(texts):
    """Documents with further columns named like those that operators add."""
    return [(i, t, None if i % 7 == 3 else f"s{i % 2}", "en", None if t is None else len(t),
             f"t{i}", f"p{i}", f"c{i}", f"i{i}")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """Random words made up for the test; insults among them mark the texts labelled as toxic."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(400)]

    def text(words, toxic=False):
        return " ".join(draw.choice(INSULTS) if toxic and draw.random() < 0.3 else draw.choice(vocabulary)
                        for _ in range(words))

    toxic = [i % 3 == 0 for i in range(240)]
    shared = text(70)
    texts = [text(60, bad) for bad in toxic]
    texts += [None, "", " \n", text(60) + " " + shared, text(60) + " " + shared, text(60_000), texts[1]]
    rows = rows_of(texts)
    rows += [rows[2], rows[2], (None, *rows[4][1:])]
    folder = f"{scratch}/odd-corpus"
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (5, None), (9999, 1)],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, toxic, shared


def test_each_stage_of_the_pipeline(spark, corpus):
    folder, texts, toxic, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def untouched(rows, *names):
        own = {r[0]: r for r in rows_of(texts)}
        places = {name: docs.columns.index(name) for name in names}
        assert all(r[name] == own[r.doc_id][at] for r in rows if r.doc_id is not None
                   for name, at in places.items())

    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    rows = clean.collect()
    untouched(rows, "text", "toxicity", "spans", "copy", "ids")
    left = {r.doc_id for r in rows}
    assert len(left & {i for i, bad in enumerate(toxic) if bad}) <= 4
    assert len(left & {i for i, bad in enumerate(toxic) if not bad}) >= 156
    assert left >= {240, 241, 242, 243, 244, 245}

    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    rows = single.collect()
    untouched(rows, "text", "toxicity", "spans", "copy", "ids")
    kept = [r.doc_id for r in rows]
    assert len(kept) == len(set(kept)) and None not in kept
    assert 240 in kept and not {241, 242, 246} & set(kept)  # one text without words, one copy

    cut = corpus_pipeline.cut_repeats(spark, single, folder)
    rows = cut.collect()
    untouched(rows, "toxicity", "spans", "copy", "ids")
    assert sorted(r.doc_id for r in rows) == sorted(kept)
    for r in rows:
        whole = texts[r.doc_id]
        assert r.text == (whole if r.doc_id not in (243, 244) else whole[:-len(shared) - 1])
        assert r.n_chars == (None if r.text is None else len(r.text))

    mix = corpus_pipeline.mix_sources(spark, cut, folder)
    assert mix.columns == docs.columns
    untouched(mix.collect(), "toxicity", "spans", "copy", "ids")


def test_the_whole_pipeline_ends_in_token_ids(spark, corpus):
    folder, texts, *_ = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(rank_file()), byte_bpe.SPLIT_PATTERN)
    assert rows and all(r.n_tokens * 4 == len(r.ids) for r in rows)
    for r in rows:
        if r.doc_id not in (243, 244):
            assert codec.decode(bytes(r.ids)) == (texts[r.doc_id] or "").encode()


def test_labels_of_one_kind_drop_nothing(spark, corpus, scratch):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for name, rows in {"all-toxic": [(i, 1) for i in range(20)], "unlabelled": []}.items():
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}").count() == docs.count()


def test_empty_tables_give_empty_results(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    labels = spark.read.parquet(f"{corpus[0]}/labels.parquet").limit(0)
    vectors = usable_vectors(spark.createDataFrame([], "vec_id long, v array<double>"), "vec_id", "v")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    files = spark.createDataFrame([], "id long, path string, text string")
    codec = byte_bpe.share_codec(spark, rank_file())
    for found in (
            max_score.exact_top_k(vectors, vectors), nearest.nearest_neighbours(vectors, vectors),
            chat.render_perspectives(turns), mixing.mix_sources(docs), byte_bpe.encode(docs, codec),
            resampling.resample(docs, labels), licenses.scan_licenses(files, "id"),
            toxicity.add_toxicity(docs, toxicity.fit_detector(docs, labels)),
            simhash.near_duplicate_groups(docs), repeats.mark_repeats(docs),
            credentials.find_credentials(docs.select("doc_id", "text")),
            alignment.align_tokens(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"),
                                   tokenizer_file("piece_bpe_32k.model"))):
        assert found.columns and found.count() == 0


def test_copies_follow_the_poisson_distribution(spark):
    means = [0.01, 0.7, 5.0, 900.0]
    rows = spark.createDataFrame([(m,) for m in means], "mean double") \
        .select("mean", mixing.poisson_steps(F.col("mean")).alias("found")).collect()
    for row in rows:
        total, first = 0.0, row.found.first
        for k, step in enumerate(row.found.steps, first):
            total += math.exp(k * math.log(row["mean"]) - row["mean"] - math.lgamma(k + 1))
            assert abs(step - total) < 1e-9
        assert total > 1 - 1e-9


def test_fingerprints_equal_counting_bit_by_bit():
    draw = random.Random(9)
    texts = ["", " \t", "One", "one two", "É É É É é", "a\x0bb\x0cc d e", "x " * 5000] + [
        "".join(draw.choices("aB \n é", k=60)) for _ in range(50)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == wanted


def test_draws_follow_weights_and_noise(spark):
    """Weights against n-gram counts without hashing; the words are made up for the test."""
    texts = ["red green", "red green red", "blue", "blue grey blue", "", None, "red"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = docs.filter("doc_id in (0, 1)").select("doc_id")

    def grams(text):
        words = (text or "").split()
        return words + list(zip(words, words[1:]))

    raw = [g for t in texts for g in grams(t)]
    good = [g for t in texts[:2] for g in grams(t)]
    size = resampling.BUCKETS

    def weight(text):
        logs = [math.log((good.count(g) + 1) / (len(good) + size) / ((raw.count(g) + 1) / (len(raw) + size)))
                for g in grams(text)]
        return resampling.PASSAGE * sum(logs) / len(logs) if logs else 0.0

    every = {r.doc_id: r for r in resampling.resample(docs, target, 1.0).collect()}
    assert len(every) == len(texts)
    for i, text in enumerate(texts):
        assert abs(every[i].log_weight - weight(text)) < 1e-6
    some = {r.doc_id for r in resampling.resample(docs, target, 0.5).collect()}
    assert some == set(sorted(every, key=lambda i: -every[i].key)[:4])
