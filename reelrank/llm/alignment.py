"""Line up the tokens of two tokenizers over the same texts.

A byte-level BPE vocabulary (side a) and a sentencepiece model (side b) cut the
same bytes in different places. Every token's start is matched with the token
of the other side that covers it, both ways; together that is every pair of
tokens that share bytes. Where tokens of both sides end together, texts fall
into groups that can stand for each other. How often each pair of ids is linked
in the whole corpus then tells which links are usual ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.byte_bpe import SPLIT_PATTERN
from reelrank.llm.rows import append_columns, unused_name
from reelrank.sources.tables import materialise

# Texts handed on together, and characters aligned at once (a single longer text is taken whole).
BATCH_ROWS = 500
BATCH_CHARS = 1_000_000
# Pairs of ids whose counts every task gets (17 bytes each); the others are joined.
SHARED_PAIRS = 1_000_000
# What follows a token in the written groups: another of its side, the other side, a new group.
SEPARATORS = [",", "|", ";"]


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file (JSON), without special tokens.

    Such files write each byte as one visible character: bytes that are visible
    in Latin-1 as themselves, the others, in order, as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["id"] for t in content["added_tokens"] if t["special"]}
    return {bytes(map(value.__getitem__, token)): rank
            for token, rank in content["model"]["vocab"].items() if rank not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece of a sentencepiece model stands for; its space sign is a space."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


class Aligner:
    """Both tokenizers of a worker, and the tables that turn their ids into bytes and text."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary,
                                   special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in vocabulary.items():
            tokens[rank] = token
        self.tokens = tokens, piece_bytes(self.b)
        self.lengths = [np.fromiter(map(len, side), np.int64, len(side)) for side in self.tokens]
        self.written = [f"{i}{s}" for i in range(max(map(len, self.tokens))) for s in SEPARATORS]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none for texts that a side does not give back byte by byte.

        Side a gives back every text, as all single bytes are tokens.
        """
        sides = [self.a.encode_ordinary(" " + t) if t else [] for t in texts], \
            self.b.encode(texts, num_threads=1)
        piece = self.tokens[1].__getitem__
        for i, text in enumerate(texts):
            if not text or b"".join(map(piece, sides[1][i])) != (" " + text).encode():
                sides[0][i] = sides[1][i] = []
        return sides

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """The new columns of some texts.

        Texts stand one after another, so a byte's place in the row of texts
        also says which text it belongs to.
        """
        sides, n = self.encode(texts), len(texts)
        counts = [np.fromiter(map(len, side), np.int64, n) for side in sides]
        last = [np.cumsum(c) for c in counts]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, c[-1])
               for side, c in zip(sides, last)]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        starts = [end - length[i] for end, length, i in zip(ends, self.lengths, ids)]
        frames = [pd.DataFrame({"start": start, side: np.arange(len(start)), f"{side}_start": start})
                  for side, start in zip("ab", starts)]
        covering_b = pd.merge_asof(frames[0], frames[1], on="start")
        covering_a = pd.merge_asof(frames[1], frames[0], on="start")
        # Tokens that start together were found from both directions.
        covering_a = covering_a[covering_a["a_start"] < covering_a["b_start"]]
        a = np.concatenate([covering_b["a"], covering_a["a"]]).astype(np.int64)
        b = np.concatenate([covering_b["b"], covering_a["b"]]).astype(np.int64)
        doc = np.searchsorted(last[0], a, "right")
        pairs, times, per_doc = distinct_pairs(doc, ids[0][a] << 32 | ids[1][b], n)

        common = np.intersect1d(*ends, assume_unique=True)
        text_ends = np.concatenate([[0], ends[0]])[last[0]]
        groups = np.diff(np.searchsorted(common, text_ends, "right"), prepend=0)
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups,
                "n_links": np.bincount(doc, minlength=n),
                "groups": self.write_groups(ids, ends, common, last),
                "pairs": pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), pa.array(pairs)),
                "times": pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), pa.array(times, pa.int32()))}

    def write_groups(self, ids, ends, common, last) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        place = np.concatenate([2 * np.searchsorted(common, end) + side for side, end in enumerate(ends)])
        order = np.argsort(place, kind="stable")
        place = place[order]
        step = np.diff(place, append=-1)
        separator = np.where(step == 0, 0, np.where(place % 2 == 0, 1, 2))
        parts = list(map(self.written.__getitem__, (3 * np.concatenate(ids)[order] + separator).tolist()))
        cuts = [0, *(last[0] + last[1]).tolist()]
        return ["".join(parts[low:high])[:-1] for low, high in zip(cuts, cuts[1:])]


def distinct_pairs(doc: np.ndarray, pairs: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Each text's different pairs, how often each occurs, and where the texts' lists begin."""
    order = np.lexsort((pairs, doc))
    doc, pairs = doc[order], pairs[order]
    new = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(pairs, prepend=-1))
    return pairs[new], np.diff(new, append=len(pairs)), np.searchsorted(doc[new], np.arange(n + 1))


def text_blocks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of at most ``BATCH_CHARS`` characters together, or a single longer one."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BATCH_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, text: str = "text") -> DataFrame:
    """Add how the tokens of both tokenizers line up over a space followed by each whole text.

    ``n_a``, ``n_b``: tokens of each side; ``groups``: ids of tokens that end
    together, as ``a1,a2|b1;a3|b2,b3``, and ``n_groups`` their number;
    ``n_links``: token pairs that share bytes; ``pairs`` (``a * 2^32 + b``, in
    order) and ``times``: the different id pairs among them and how often each
    occurs. Texts that are null or empty, or that a tokenizer changes, have no
    tokens: zeros and empty values. Special tokens' names are plain text. Long
    texts are taken whole, repeated rows stay, an empty table gives an empty
    one, and input columns named like new ones are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    # Two vocabulary files of a few MB.
    shared = docs.sparkSession.sparkContext.broadcast((read_byte_vocabulary(vocabulary_path), model))
    fields = [T.StructField(name, kind) for name, kind in [
        ("n_a", T.LongType()), ("n_b", T.LongType()), ("n_groups", T.LongType()),
        ("n_links", T.LongType()), ("groups", T.StringType()), ("pairs", T.ArrayType(T.LongType())),
        ("times", T.ArrayType(T.IntegerType()))]]

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            blocks = [aligner.align(block) for block in text_blocks(texts)]
            yield [pa.concat_arrays([b[f.name] if isinstance(b[f.name], pa.Array) else pa.array(b[f.name])
                                     for b in blocks]) for f in fields]

    return append_columns(docs, text, fields, compute, BATCH_ROWS)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Links of each id pair in the whole corpus: ``pair, b, count, is_best``.

    ``is_best``: no other pair of this b id has more links.
    """
    counts = materialise(
        aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
        .withColumn("b", F.col("pair").bitwiseAND(2 ** 32 - 1)), "link-counts")
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    return counts.join(best, "b").select("pair", "b", "count", (F.col("count") == F.col("best")).alias("is_best"))


def frequent_pairs(counts: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The pairs that have at least some power of two of links, ``most`` at most, and that limit."""
    sizes = sorted(counts.groupBy(F.length(F.bin("count")).alias("digits")).count().collect(), reverse=True)
    limit, total = 2 ** 63 - 1, 0
    for digits, n in sizes:
        total += n
        if total > most:
            break
        limit = 2 ** (digits - 1)
    return counts.filter(F.col("count") >= limit), limit


def score_links(aligned: DataFrame, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts, and drop ``pairs`` and ``times``.

    A link's count is how many links of the whole table join the same two ids.
    ``count_sum`` adds it up over a text's links; ``n_best`` is the number of
    links whose count is the highest of their b id, ties included. Most links
    belong to few pairs: every task gets the counts of the frequent ones, and
    only rows with other pairs are joined with the rest.
    """
    row = unused_name(aligned, "row_number")
    aligned = materialise(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = materialise(link_counts(aligned), "link-scores")
    frequent, limit = frequent_pairs(counts, shared_pairs)
    known = frequent.select("pair", "count", "is_best").orderBy("pair").toArrow()
    # A last entry that no pair equals, so that every search ends at an entry.
    shared = aligned.sparkSession.sparkContext.broadcast(
        [np.append(known[c].to_numpy(), end) for c, end in (("pair", 2 ** 63 - 1), ("count", 0), ("is_best", False))])
    links = "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, times: int>>"
    fields = [T.StructField("found", T.StructType.fromDDL(links))]

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        pair, count, is_best = shared.value
        for batch in batches:
            lists, times = batch.field("pairs"), batch.field("times").flatten().to_numpy()
            pairs = lists.flatten().to_numpy()
            at = np.searchsorted(pair, pairs)
            hit = pair[at] == pairs
            cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])

            def add_up(values: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[cuts]), pa.int64())

            rare = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(~hit)])[cuts], pa.int32()),
                pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit], pa.int32())],
                                           names=["pair", "times"]))
            yield [pa.StructArray.from_arrays([add_up(times * (hit & is_best[at])), add_up(times * (hit * count[at])), rare],
                                              names=["n_best", "count_sum", "rare"])]

    kept = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]
    found = materialise(
        append_columns(aligned.select(*kept, F.struct("pairs", "times").alias("_links")), "_links",
                       fields, compute).drop("_links"), "known-links")
    rest = found.select(row, F.explode("found.rare").alias("link")).select(row, "link.*") \
        .join(counts.filter(F.col("count") < limit), "pair").groupBy(row) \
        .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("_best"),
             F.sum(F.col("times") * F.col("count")).alias("_sum"))
    return found.join(rest, row, "left").select(
        *[c for c in kept if c != row],
        (F.col("found.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
