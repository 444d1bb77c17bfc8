"""Credentials, dialogue repair and token alignment against brute force, on small odd tables."""

import heapq
import random
import time
from collections import Counter

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import alignment, byte_bpe, chat, credentials, dialogue_repair, nearest
from reelrank.llm.jobs import rank_file, tokenizer_file
from reelrank.llm.tiles import usable_vectors


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, credentials string")
    return [[(c.kind, texts[r.id][c.start:c.end]) for c in r.credentials]
            for r in credentials.find_credentials(docs).orderBy("id").collect()]


def test_weak_candidates_count_only_together(spark):
    """All credentials here are made up for the test."""
    key, secret, host = "AKIA" + "B7" * 8, "aB3" + "xY9+" * 9 + "z", "postgres://db.example.com/main"
    base = [("access", key)]
    linked = [("secret", secret)]
    texts = [None, "", "nothing here", f"é {secret}", f"see {host}", f"login: maria", f"{key} é {secret}",
             f"{key}\n\n{secret}", key + " " * 301 + secret, f"login: maria {secret} {host}",
             "login: maria " + host, "Password = 'short'", "API-KEY token: \"abcd1234\" " + "0f" * 16]
    assert found_in(spark, texts) == [
        [], [], [], [], [], [], base + linked, base, base,
        [("identifier", "login: maria"), ("secret", secret), ("endpoint", host)], [], [],
        [("assign", 'token: "abcd1234'), ("hex", "0f" * 16)]]
    assert found_in(spark, []) == []


def test_a_failed_match_uses_up_its_text(spark):
    """Made up for the test: a name inside a value that is too short is no second match."""
    assert found_in(spark, ["secret=api_key: abcdefghij", "ſecret=abcdefghij toKen==abcdefgh"]) \
        == [[], [("assign", "toKen==abcdefgh")]]


def test_intervals_meet_as_in_brute_force():
    draw = np.random.default_rng(5)
    low, start = draw.integers(0, 60, 80), draw.integers(0, 60, 9)
    high, end = low + draw.integers(1, 6, 80), start + draw.integers(1, 6, 9)
    want = [any(s < h and e > x for s, e in zip(start, end)) for x, h in zip(low, high)]
    assert credentials.meets(start, end, low, high).tolist() == want


def cheapest(letters):
    """Cost and audit by trying all edits, cheapest and alphabetically first ones before others."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(letters) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        ways = [(3, "I", i, r) for r in "ua"]
        if i < len(letters):
            role, fault = dialogue_repair.meaning(letters[i])
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                ways += [(extra, "K", i + 1, role)] + [(3 + extra, "R", i + 1, r) for r in "ua"]
        for more, edit, at, role in ways:
            if (state, role) in after:
                heapq.heappush(heap, (cost + more, audit + edit, at, after[state, role]))


def test_cheapest_edits_equal_brute_force():
    draw, repairs = random.Random(6), dialogue_repair.Repairs()
    for _ in range(400):
        letters = "".join(chr(65 + draw.randrange(16)) * draw.choice([1, 1, 2, 9]) for _ in range(draw.randrange(7)))
        cost, edits = repairs.cheapest(letters)
        assert (cost, "".join(e for e, _ in edits)) == cheapest(letters)


def test_repaired_dialogues(spark, monkeypatch):
    """The dialogues are made up for the test."""
    rows = [("a", 1, "user", "Hi."), ("a", 2, "assistant", "Hello."), ("a", 2, "assistant", "Hello."),
            ("a", 5, "assistant", "Cut"), ("b", None, None, None), ("b", 1, "system", " \n"), (None, 7, "user", "Yes?"),
            ("c", 3, "tool", "Done.")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").withColumn("at", F.lit(1))
    monkeypatch.setattr(dialogue_repair, "PIECE", 2)
    report, repaired = dialogue_repair.repair_dialogues(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {"a": (2, 0, 1, 1, 2, 8, "KKDD"), "b": (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI"),
                     "c": (0, 0, 0, 0, 0, 4, "D")}
    lines = {(r.conv_id, r.role, r.text) for r in repaired.collect()}
    assert lines == {("a", "user", "Hi."), ("a", "assistant", "Hello."), (None, "user", "Yes?"), (None, "assistant", "")}
    assert dialogue_repair.text_digests(repaired).count() == 2
    report, repaired = dialogue_repair.repair_dialogues(turns.limit(0))
    assert report.count() == repaired.count() == 0


def test_alignment_equals_brute_force(spark):
    texts = [None, "", " ", "one", "one", "Tag <|endoftext|> <s> 漢字 🎉 don't", "a▁b", "y" * 5000, "tab\tand\n\nlines  "]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    pieces, tokens = alignment.piece_bytes(second), {i: t for t, i in alignment.read_byte_vocabulary(files[0]).items()}
    want, links = {}, {}
    for i, text in enumerate(texts):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        if b"".join(pieces[x] for x in b) != (" " + (text or "")).encode():
            a, b = [], []
        spans = []
        for ids, known in ((a, tokens), (b, pieces)):
            ends = np.cumsum([len(known[x]) for x in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        links[i] = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        groups, low = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(x) for s, e, x in side if low < e <= end) for side in spans))
            low = end
        want[i] = len(a), len(b), len(groups), len(links[i]), ";".join(groups)
    counts = Counter(link for own in links.values() for link in own)
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    aligned = alignment.align_tokens(docs, *files)
    for shared in (1_000_000, 3):  # with all counts in every task, and with joined ones
        found = alignment.score_links(aligned, shared).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for r in found} == want
        assert {r.doc_id: (r.n_best, r.count_sum) for r in found} == {
            i: (sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own)) for i, own in links.items()}
    assert alignment.score_links(alignment.align_tokens(docs.limit(0), *files)).count() == 0


def test_letters_of_every_unicode_version_split_as_in_tiktoken():
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(rank_file()))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=codec.ranks)
    newer = codec.newer[1:-1]
    others = [chr(c) for c in range(0, 0x110000, 97) if not 0xD800 <= c < 0xE000]
    for letters in (newer[::7], others):
        text = " ".join(f"a{c}'ve 1{c}2" for c in letters)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == known.encode_ordinary(text)


def test_long_texts_encode_in_little_time():
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(rank_file()))
    start = time.process_time()
    assert len(codec.encode("plain words é 漢 " * 50_000)) > 1_000_000
    assert time.process_time() - start < 5


def test_an_encoder_remembers_a_bounded_number_of_pairs(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 50)
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(rank_file()))
    for number in range(300):
        text = f"{number:x}xq{number * 7919:x}zk{number}"
        assert codec.decode(codec.encode(text)).decode() == text
        assert len(codec.compatible) <= 50 and len(codec.pieces) <= 50


def test_the_index_finds_neighbours_beyond_its_sample(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 24))
    data = centres[draw.integers(0, 40, 6000)] + 0.5 * draw.normal(size=(6000, 24))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, v array<double>")
    vectors = usable_vectors(rows, "vec_id", "v")
    found = nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 10, sample_rows=512).collect()
    assert len(found) == 600
    hits = 0
    for query in range(0, 6000, 100):
        away = np.sqrt(np.square(data - data[query]).sum(axis=1))
        away[query] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_turns_without_a_number_are_all_kept(spark):
    """The turns are made up for the test."""
    rows = [(1, None, "ann", "ok")] * 3 + [(1, 1, "ann", "hi"), (1, 1, "ann", "hi"), (1, 2, "bob", "hey")] \
        + [(None, 1, "cat", "ok")] * 700
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = chat.render_perspectives(turns).collect()
    said = Counter()
    for part in parts:
        said[part.conv_id, part.speaker] += len(part.learned)
        assert part.text.count("<|end|>") <= chat.TURNS_PER_PART
    assert said == {(1, "ann"): 4, (1, "bob"): 1, (None, "cat"): 700}
