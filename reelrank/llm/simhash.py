"""SimHash near-duplicate groups by a binary-trie self-join.

Documents with the same fingerprint are one entry. Fingerprints that differ in
at most ``max_bits`` bits agree on one of ``max_bits + 1`` blocks of bits, so
each fingerprint is sent to one place per block value and no further. There,
the fingerprints form a binary trie below that block, and pairs of its nodes
are walked together from the root: bits in which the two paths differ add up,
and a pair is dropped once they exceed the budget. What a place reports is a
spanning forest of the links, never all pairs, so a group of copies costs as
many rows as it has distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.components import connected_components
from reelrank.llm.rows import append_columns, unused_name
from reelrank.sources.tables import materialise

SHINGLE_SEED = 42

# Fingerprints that one place takes before its group is split (8 MB of them).
GROUP_LIMIT = 1_000_000
# Node pairs handled at a time (about 100 MB).
PAIRS_AT_A_TIME = 1_000_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hash_one = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_one(s, SHINGLE_SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: each whole text's SimHash as a signed 64-bit integer (null text: 0)."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch], "u8")
            yield [pa.array(prints.view("i8"))]

    return append_columns(docs, text, [T.StructField("fingerprint", T.LongType())], compute)


class _Labels:
    """Components of array positions, each labelled with its smallest position."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.changes = self.label

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        label = self.label
        while len(left):
            a, b = label[left], label[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (shorter := label[label]).tobytes() != label.tobytes():
                label = shorter
        self.label = label
        self.changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])

    def joined(self, start1, end1, start2, end2) -> np.ndarray:
        """Whether all positions of two ranges are known to be in one component."""
        return ((self.changes[end1 - 1] == self.changes[start1])
                & (self.changes[end2 - 1] == self.changes[start2])
                & (self.label[start1] == self.label[start2]))


def trie_links(prints: np.ndarray, group_starts: np.ndarray, depth: int,
               max_bits: int) -> np.ndarray:
    """Components among 64-bit values of the same group that differ in at most ``max_bits`` bits.

    Each group is sorted, distinct and shares its first ``depth`` bits. Returns
    for each position the smallest position of its component.
    """
    labels = _Labels(len(prints))
    ends = np.append(group_starts[1:], len(prints))
    roots = np.stack([group_starts, ends, group_starts, ends, np.zeros_like(ends)])
    ones_before: dict[int, np.ndarray] = {}
    waiting = [(depth, roots)]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS_AT_A_TIME:
            waiting += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        start1, end1, start2, end2, differing = pairs
        alone = (end1 - start1 == 1) & (end2 - start2 == 1)
        if alone.any():
            left, right = start1[alone], start2[alone]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
            labels.unite(left[near], right[near])
        open_ = ~alone & ~labels.joined(start1, end1, start2, end2)
        start1, end1, start2, end2, differing = pairs[:, open_]
        if not len(start1):
            continue
        if bit not in ones_before:
            ones = (prints >> np.uint64(63 - bit)) & np.uint64(1)
            ones_before[bit] = np.concatenate([[0], np.cumsum(ones.astype(np.int64))])
        count = ones_before[bit]
        cut1, cut2 = end1 - count[end1] + count[start1], end2 - count[end2] + count[start2]
        own = start1 == start2
        below = np.concatenate([
            np.stack([start1, cut1, start2, cut2, differing]),
            np.stack([cut1, end1, cut2, end2, differing]),
            np.stack([start1, cut1, cut2, end2, differing + 1]),
            np.stack([cut1, end1, start2, cut2, differing + 1])[:, ~own],
        ], axis=1)
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        waiting.append((bit + 1, below[:, keep]))
    return labels.label


def fingerprint_links(prints: DataFrame, max_bits: int = 3,
                      group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``max_bits`` bits.

    Every such pair is connected through the links, though not each by its own.
    A block value that more than ``group_limit`` fingerprints share is split
    into parts, and every two parts meet in one place.
    """
    spark = prints.sparkSession
    blocks = max_bits + 1
    width = 64 // blocks
    turned = prints.select(
        F.posexplode(F.array(*[
            F.shiftleft("fingerprint", width * i).bitwiseOR(
                F.shiftrightunsigned("fingerprint", 64 - width * i)) if i else F.col("fingerprint")
            for i in range(blocks)])).alias("turn", "turned"),
    ).withColumn("block", F.shiftrightunsigned("turned", 64 - width))
    large = materialise(
        turned.groupBy("turn", "block").count().filter(F.col("count") > group_limit)
        .select("turn", "block", F.ceil(F.col("count") / group_limit).cast("int").alias("parts")),
        "simhash-large-groups")
    placed = (
        turned.join(large, ["turn", "block"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("turned"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("turn", "block", F.least("part", "other").alias("first"),
                F.greatest("part", "other").alias("second"), "turned"))
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        keys = [table[c].to_numpy() for c in ("turn", "block", "first", "second")]
        values = table["turned"].to_numpy().view(np.uint64)
        order = np.lexsort([values, *reversed(keys)])
        keys, values = [k[order] for k in keys], values[order]
        new = np.ones(len(values), bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        label = trie_links(values, np.flatnonzero(new), width, max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        turn = (width * keys[0][linked]).astype(np.uint64)
        ends = []
        for v in (values[linked], values[label[linked]]):
            back = np.where(turn > 0, (v >> turn) | (v << ((np.uint64(64) - turn) % np.uint64(64))),
                            v)
            ends.append(pa.array(back.view(np.int64)))
        yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return placed.repartition(shuffles, "turn", "block", "first", "second") \
        .mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document: ``fingerprint`` and ``component_id``, the smallest id it is linked with.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, directly or over others. Null, empty and blank texts have fingerprint
    0 and are linked like any other. Repeated rows each get a row. Other
    columns are left out. An empty table gives an empty result.
    """
    named = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    prints = materialise(add_fingerprints(named, "text", shingle_words)
                         .select("doc_id", "fingerprint"), "simhash-fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           "simhash-distinct")
    members = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    linked = (
        distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialise(
        distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .join(smallest, "component", "left")
        .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "simhash-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep exactly one row of each group of near duplicates, all columns.

    It is the row with the smallest id, then the smallest hash of its text; rows
    without an id come last. Of rows that repeat both, one stays.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    key, own_id = unused_name(docs, "_key"), F.col(f"`{id_column}`")
    # Never null, and equal only for rows with the same id and text, which share a group.
    keyed = docs.withColumn(key, F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"),
                                          F.xxhash64(f"`{text}`").alias("hash")))
    groups = near_duplicate_groups(keyed, key, text, shingle_words, max_bits)
    # Keys to drop, and those to keep that several rows have.
    listed = materialise(
        groups.groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("best")).count()
        .filter("not best or count > 1").select(F.col("doc_id").alias(key), "best"),
        "simhash-listed")
    single = keyed.join(listed, key, "left_anti").select(*columns)
    row = F.struct(*columns)
    repeated = keyed.join(listed.filter("best"), key, "left_semi").groupBy(key) \
        .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row"))
    return single.union(repeated.select("row.*"))
