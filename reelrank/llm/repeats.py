"""Cut passages that repeat anywhere in the corpus, found in a suffix order.

Every string of ``length`` bytes is represented by one short anchor inside it,
chosen by content alone, so equal strings have equal anchors. Only strings
whose anchor occurs elsewhere can repeat; they are gathered by anchor. Where
all strings around an anchor are equal they repeat as they are. Where they
differ, one copy of each goes into a suffix order of the collection
(``collection_index``), which tells exactly which strings are shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.collection_index import repeated_starts
from reelrank.llm.rows import append_columns, unused_name
from reelrank.sources.tables import materialise

LENGTH = 200
ANCHOR = 24
# Text handled at a time; stretches are cut there, which changes no result. The numbers
# computed for each byte take some 100 times as much memory, and small ones stay in the cache.
CHUNK_BYTES = 500_000
# Strings that one suffix order is built from, unless one anchor has more.
STRINGS_AT_A_TIME = 120
# Different stretches around one anchor from which on their strings are counted one by one.
MOST_STRETCHES = 20_000

STRETCHES = "row long, start int, strings int, anchor long, stretch long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(to_right[:n], from_left[width - 1:width - 1 + n])


def find_stretches(data: bytes, starts: np.ndarray, ends: np.ndarray,
                   length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: text number, start, count, anchor hash.

    ``data`` holds texts from ``starts`` to ``ends``. The anchor of a string is
    its ``ANCHOR`` bytes of smallest hash, the first of them if there are ties.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - ANCHOR + 1
    hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += words[8:8 + n]
    hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes += words[16:16 + n]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    # The low 24 bits give way to the position, so that the first of equal hashes wins.
    low = np.uint64(0xFFFFFF)
    chosen = (_sliding_minimum((hashes & ~low) | np.arange(n, dtype=np.uint64),
                               length - ANCHOR + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(starts)), np.maximum(ends - starts - length + 1, 0))
    if not len(text):
        return empty, empty, empty, empty
    counts = np.bincount(text, minlength=len(starts))
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    first = np.flatnonzero(np.concatenate(
        [[True], (chosen[at[1:]] != chosen[at[:-1]]) | (text[1:] != text[:-1])]))
    return (text[first], at[first], np.diff(np.append(first, len(text))),
            hashes[chosen[at[first]]].view(np.int64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts of about ``CHUNK_BYTES`` together: (row, offset in its text, bytes) each."""
    held, size = [], 0
    for batch in batches:
        for row, text in zip(batch[0].to_pylist(), batch[1]):
            data = (text.as_py() or "").encode()
            for offset in range(0, max(len(data) - LENGTH + 1, 0), CHUNK_BYTES):
                held.append((row, offset, data[offset:offset + CHUNK_BYTES + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= CHUNK_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _chunks(batches):
        data = b"".join(t[2] for t in texts)
        ends = np.cumsum([len(t[2]) for t in texts])
        starts = ends - [len(t[2]) for t in texts]
        text, at, strings, anchors = find_stretches(data, starts, ends)
        view, digest = memoryview(data), xxhash.xxh3_64_intdigest
        stretch = np.fromiter((digest(view[a:a + n + LENGTH - 1])
                               for a, n in zip(at.tolist(), strings.tolist())), np.uint64, len(at))
        rows, offsets = np.array([t[0] for t in texts]), np.array([t[1] for t in texts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[text]), pa.array((at - starts[text] + offsets[text]).astype(np.int32)),
             pa.array(strings.astype(np.int32)), pa.array(anchors), pa.array(stretch.view(np.int64))],
            names=["row", "start", "strings", "anchor", "stretch"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are listed with each text."""
    for batch in batches:
        found = []
        for text, wanted in zip(batch[0], batch[1].to_pylist()):
            data = text.as_py().encode()
            for w in wanted:
                end = w["start"] + w["strings"] + LENGTH - 1
                found.append((w["anchor"], w["stretch"], w["copies"], data[w["start"]:end]))
        columns = list(zip(*found)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["anchor", "stretch", "copies", "data"])


def shared_strings(texts: list[bytes], copies: list[int], length: int = LENGTH) -> list[list]:
    """Per text, the runs ``(first, end)`` of starts whose string occurs again in any text."""
    runs = []
    for shared, n, data in zip(repeated_starts(texts, length), copies, texts):
        hit = np.zeros(len(data) - length + 3, np.int8)
        hit[1:-1] = True if n > 1 else shared[:len(data) - length + 1]
        edges = np.flatnonzero(np.diff(hit))
        runs.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return runs


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix orders over whole anchor groups; the rows come sorted by anchor and stretch."""
    held: list[tuple] = []

    def compared() -> pa.RecordBatch:
        runs = shared_strings([h[3] for h in held], [h[2] for h in held])
        found = [(h[0], h[1], first, end) for h, own in zip(held, runs) for first, end in own]
        columns = list(zip(*found)) or [[]] * 4
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["anchor", "stretch", "first", "end"])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[-1][:2] == row[:2]:
                continue  # the same stretch, cut from a row that repeats another
            if len(held) >= STRINGS_AT_A_TIME and held[-1][0] != row[0]:
                yield compared()
            held.append(row)
    if held:
        yield compared()


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the stretches by its hash."""
    for batch in batches:
        for anchor, stretch, copies, data in zip(*(c.to_pylist() for c in batch.columns)):
            n = len(data) - LENGTH + 1
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(data[i:i + LENGTH]) for i in range(n)),
                                 np.uint64, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, anchor)), pa.array(np.full(n, stretch)),
                 pa.array(np.full(n, copies)), pa.array(np.arange(n)), pa.array(hashes.view(np.int64))],
                names=["anchor", "stretch", "copies", "first", "string"])


def _merged(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
    """Runs of repeated string starts as the byte ranges that they cover."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        merged = []
        for runs in batch.to_pylist():
            spans: list[dict] = []
            for start, end in sorted((r["first"], r["end"] + LENGTH - 1) for r in runs):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            merged.append(spans)
        yield [pa.array(merged, kind)]


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def mark_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``spans``: the byte ranges of each text covered by strings that repeat.

    A string is ``LENGTH`` bytes of UTF-8 that start at two or more places, in
    one document or several, and never cross documents. Ranges are sorted and do
    not touch. Null, empty and short texts have none. Rows that repeat another
    are documents of their own, so their texts repeat. Other columns pass
    through (one named ``spans`` is replaced).
    """
    row = F.xxhash64(f"`{id_column}`", F.xxhash64(f"`{text}`")).alias("row")
    texts = docs.select(row, F.col(f"`{text}`").alias("text"))
    # Written once: they are counted by anchor, and then joined with the anchors that repeat.
    stretches = materialise(texts.filter(F.octet_length("text") >= LENGTH)
                            .mapInArrow(_stretches, STRETCHES), "repeats-all")

    repeated = materialise(
        stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("low"),
                                        F.max("stretch").alias("high"))
        .filter("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("equal")),
        "repeats-anchors")
    found = materialise(stretches.join(repeated, "anchor"), "repeats-stretches")

    # One copy of each stretch around anchors where they differ.
    different = materialise(
        found.filter("not equal").groupBy("anchor", "stretch").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "start", "strings")).alias("at")),
        "repeats-different")
    crowded = materialise(different.groupBy("anchor").count().filter(F.col("count") > MOST_STRETCHES)
                          .select("anchor"), "repeats-crowded")
    wanted = materialise(
        different.groupBy(F.col("at.row").alias("row")).agg(F.collect_list(F.struct(
            "anchor", "stretch", "copies", F.col("at.start").alias("start"),
            F.col("at.strings").alias("strings"))).alias("wanted")), "repeats-wanted")
    cut = texts.join(wanted, "row").select("text", "wanted") \
        .mapInArrow(_cut_out, "anchor long, stretch long, copies long, data binary")
    cut = materialise(cut, "repeats-cut")
    ranges = "anchor long, stretch long, first long, end long"
    compared = cut.join(crowded, "anchor", "left_anti") \
        .repartition("anchor").sortWithinPartitions("anchor", "stretch").mapInArrow(_compare, ranges)
    strings = cut.join(crowded, "anchor", "left_semi").dropDuplicates(["anchor", "stretch"]) \
        .select("anchor", "stretch", "copies", "data").mapInArrow(
            _one_by_one, "anchor long, stretch long, copies long, first long, string long")
    shared = strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1")
    counted = strings.join(shared, "string", "left_semi") \
        .select("anchor", "stretch", "first", (F.col("first") + 1).alias("end"))
    shared_runs = materialise(compared.union(counted), "repeats-shared")

    runs = found.filter("equal").select(
        "row", F.col("start").alias("first"), (F.col("start") + F.col("strings")).alias("end")
    ).union(found.filter("not equal").join(shared_runs, ["anchor", "stretch"]).select(
        "row", (F.col("start") + F.col("first")).cast("int"),
        (F.col("start") + F.col("end")).cast("int")))
    per_row = runs.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    spans = materialise(append_columns(per_row, "runs", [T.StructField("spans", SPANS)], _merged)
                        .select("row", "spans"), "repeats-spans")

    key = unused_name(docs, "_row")
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"]
    return docs.select(*columns, row.alias(key)) \
        .join(spans.withColumnRenamed("row", key), key, "left") \
        .select(*columns, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _kept(data: bytes, spans: list[dict]) -> bytes:
    at, parts = 0, []
    for span in spans:
        parts.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


def remaining_bytes(marked: DataFrame, text: str = "text") -> DataFrame:
    """Add ``kept``: the bytes of each text outside its ``spans`` (null text: none)."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            yield [pa.array([_kept((t.as_py() or "").encode(), s.as_py())
                             for t, s in zip(batch.field(0), batch.field(1))], pa.binary())]

    return append_columns(marked, F.struct(f"`{text}`", "spans"),
                          [T.StructField("kept", T.BinaryType())], compute)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The same documents with repeated strings cut from their texts, all copies alike.

    A character stays whole or goes whole: what is left of one that a cut hits
    is dropped. Null texts stay null; all other columns are unchanged.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            yield [pa.array([t.as_py() if not len(s) else _kept(t.as_py().encode(), s.as_py())
                             .decode("utf-8", "ignore")
                             for t, s in zip(batch.field(0), batch.field(1))], pa.string())]

    marked = mark_repeats(docs, id_column, text)
    return append_columns(marked, F.struct(f"`{text}`", "spans"),
                          [T.StructField(text, T.StringType())], compute) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])
