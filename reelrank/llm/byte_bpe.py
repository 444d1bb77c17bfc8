"""Byte-level BPE encoding and decoding in linear time.

Plain BPE merges a piece again and again. Here a piece is covered by longest
matches found with an Aho-Corasick automaton (bytes mapped to Latin-1
characters), and a match is kept only if BPE itself would leave a boundary
between it and the token before it. Otherwise the next shorter match is tried,
or the last token is taken back. Whether two tokens may stand side by side
depends on those two alone, so it is remembered, and each end position is
ruled out at most once. The ids equal those of the merges.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelrank.llm.rows import append_columns, share, shared_value

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# A private character: neither a letter nor a digit nor white space.
SIGN = "\ue000"

# Pieces whose ids a worker remembers (about 30 MB); further ones are encoded each time.
REMEMBERED_PIECES = 150_000
# Texts whose ids or bytes a worker holds before it hands them on.
TEXTS_AT_A_TIME = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token, space, id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def newer_letters() -> str:
    """A character class of the letters and digits that tiktoken's Unicode version doesn't have.

    ``regex`` follows a later version. To tiktoken they are signs, and split as such.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    probe = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]+", special_tokens={},
                              mergeable_ranks={bytes([b]): b for b in range(256)})
    known = set(bytes(probe.encode_ordinary(every)).decode())
    newer = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if c not in known]
    return "[" + SIGN + "".join(newer) + "]"


def any_of(letters: str) -> re.Pattern:
    """A pattern that finds one of the characters at the speed of plain scanning.

    ``re`` looks characters below U+10000 up in a table, but compares others with
    one listed character after the other. Here neighbours are joined to ranges, and
    those from U+10000 on are only tried on characters from there on.
    """
    runs: list[list[int]] = []
    for code in sorted(set(map(ord, letters))):
        if runs and code == runs[-1][1] + 1 and code != 0x10000:
            runs[-1][1] = code
        else:
            runs.append([code, code])
    low, high = ("".join(rf"\U{first:08x}-\U{last:08x}" for first, last in runs if (first > 0xFFFF) == beyond)
                 for beyond in (False, True))
    return re.compile("|".join(filter(None, [
        low and f"[{low}]", high and rf"(?=[\U00010000-\U0010ffff])[{high}]"])))


def unpack(ids: bytes, token_bytes: dict[int, bytes]) -> bytes:
    """The bytes that a text's packed ids stand for."""
    return b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class BytePairCodec:
    """Encoder and decoder of one vocabulary. All 256 single bytes must be tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.newer = newer_letters()
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for rank in sorted(self.token_bytes):
            self._add(rank)
        self.shorter = {rank: self._next_shorter(token) for rank, token in self.token_bytes.items()}
        self.automaton.make_automaton()
        self._forget()

    def _forget(self) -> None:
        self.splitter = self.signs = None
        self.pieces: dict[str, bytes] = {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("splitter", "signs", "pieces")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def _add(self, rank: int) -> None:
        """Find the merge that makes a token; one that no merge makes only matches whole pieces."""
        token = self.token_bytes[rank]
        if len(token) > 1:
            for cut in range(len(token) - 1, 0, -1):
                pair = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if None not in pair and max(pair) < rank and all(map(self._mergeable, pair)) \
                        and self._boundary_holds(*pair):
                    self.halves[rank] = pair
                    self.merged[pair] = rank
                    break
            else:
                return
        self.automaton.add_word(token.decode("latin-1"), (len(token), rank))

    def _next_shorter(self, token: bytes) -> int | None:
        prefixes = (self.ranks.get(token[:cut]) for cut in range(len(token) - 1, 0, -1))
        return next((p for p in prefixes if p is not None and self._mergeable(p)), None)

    def _mergeable(self, rank: int) -> bool:
        return rank in self.halves or len(self.token_bytes[rank]) == 1

    def _boundary_holds(self, left: int, right: int) -> bool:
        """Whether BPE on the joined bytes would end with exactly these two tokens.

        The merges next to the boundary are undone, latest first. The boundary
        is lost if, at some moment, a merge across it had come before the one
        undone last. Equal merges happen from left to right.
        """
        before = float("inf")
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < before:
                return False
            left_made = left if left in self.halves else -1
            right_made = right if right in self.halves else -1
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def _fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PIECES:
                self.compatible.clear()
            known = self.compatible[left, right] = self._boundary_holds(left, right)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = rank  # later ends are longer
        ids: list[int] = []
        ruled_out = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None and (
                    ruled_out[at + len(self.token_bytes[token])]
                    or ids and not self._fits(ids[-1], token)):
                token = self.shorter[token]
            if token is None:
                ruled_out[at] = 1
                token = ids.pop()
                at -= len(self.token_bytes[token])
            else:
                ids.append(token)
                at += len(self.token_bytes[token])
                token = longest[at]
        return ids

    def _packed_piece(self, piece: str) -> bytes:
        packed = self.pieces.get(piece)
        if packed is None:
            packed = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
            if len(self.pieces) < REMEMBERED_PIECES and len(piece) < 100:
                self.pieces[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """A text's ids, packed as little-endian unsigned 32-bit integers."""
        if self.splitter is None:
            self.splitter, self.signs = regex.compile(self.pattern), any_of(self.newer[1:-1])
        if not self.signs.search(text):
            pieces = self.splitter.findall(text)
        else:
            pieces = [text[m.start():m.end()] for m in self.splitter.finditer(self.signs.sub(SIGN, text))]
        return b"".join(map(self._packed_piece, pieces))

    def decode(self, ids: bytes) -> bytes:
        return unpack(ids, self.token_bytes)


def share_codec(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """Build the codec of a rank file once and send it to the executors.

    Its size depends on the vocabulary alone (a few MB for 50,000 tokens).
    """
    return share(spark, BytePairCodec(read_ranks(rank_file), pattern))


def encode(docs: DataFrame, codec, text: str = "text") -> DataFrame:
    """Add ``ids``: each whole text's token ids, packed as little-endian unsigned 32-bit integers.

    Packed ids are what token files for training hold; ``length(ids) / 4`` is
    the number of tokens. Null and empty texts have no tokens and get empty
    ids. Repeated rows stay, and other columns pass through (one named ``ids``
    is replaced).
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            yield [pa.array([shared_value(codec).encode(t.as_py() or "") for t in batch], pa.binary())]

    return append_columns(docs, text, [T.StructField("ids", T.BinaryType())], compute, TEXTS_AT_A_TIME)


def decode(tokens: DataFrame, codec, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that packed ids stand for (null and empty ids: no bytes).

    Workers that decode get the tokens' bytes alone, not the tables for encoding.
    """
    token_bytes = share(tokens.sparkSession, shared_value(codec).token_bytes)

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            known = shared_value(token_bytes)
            yield [pa.array([unpack(i.as_py() or b"", known) for i in batch], pa.binary())]

    return append_columns(tokens, ids, [T.StructField("decoded", T.BinaryType())], compute, TEXTS_AT_A_TIME)
