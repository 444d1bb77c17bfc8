"""Find credentials in texts, also those whose parts only tell something together.

Some strings give themselves away: a value assigned to a name like ``password``,
a cloud access key, a long run of hex digits. Others, such as a login name, a
random-looking string or a server address, are harmless alone and are reported
only where the parts of a credential meet: each candidate's surroundings are
joined, as an interval, with the parts of the other roles in the same paragraph.
A text is one row and holds its own scopes, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelrank.llm.rows import append_columns

IDENTIFIER, SECRET, ENDPOINT = range(3)

# Certain finds, in the order that breaks ties: kind, pattern, group to measure, least length, role.
# Assigned names and hex digits are taken as ASCII letters only.
CERTAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8, SECRET),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16, IDENTIFIER),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32, SECRET),
]
# Candidates: kind, pattern, role.
WEAK = [
    ("identifier", re.compile(
        r"""\b(?:user(?:_?name)?|login|(?:client|account|tenant|access_?key)_?id)["']?\x20*[:=]\x20*["']?"""
        r"""[A-Za-z0-9@._-]{3,}""", re.IGNORECASE | re.ASCII), IDENTIFIER),
    ("secret", re.compile(
        r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
        r"[A-Za-z0-9+/]{20,128}={0,2}(?![A-Za-z0-9+/=_-])"), SECRET),
    ("endpoint", re.compile(
        r"""(?:https?|wss?|s3|ftp|amqps?|redis|mongodb|mysql|postgres(?:ql)?|jdbc:[a-z]+)://[^\s"'<>]+"""),
     ENDPOINT),
]
# The roles that must be near for a candidate of each role to count.
COMPLEMENTS = {IDENTIFIER: [SECRET], SECRET: [IDENTIFIER], ENDPOINT: [IDENTIFIER, SECRET]}
KINDS = [kind for kind, *_ in CERTAIN + WEAK]
SCOPE_BREAK = re.compile(r"\n[\x20\t\r]*\n")
# Characters between the parts of a credential, at most.
REACH = 300


def meets(starts: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the intervals ``low``-``high`` overlap any of ``starts``-``ends``.

    As many intervals overlap as start before ``high``, less those that end by ``low``.
    """
    return np.searchsorted(np.sort(starts), high, "left") > np.searchsorted(np.sort(ends), low, "right")


def find_parts(text: str, reach: int = REACH) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every credential part of a text, in order."""
    certain, roles = [], []
    for kind, (_, pattern, group, least, role) in enumerate(CERTAIN):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                certain.append((match.start(), kind, match.end()))
                roles.append(role)
    weak, weak_roles = [], []
    for kind, (_, pattern, role) in enumerate(WEAK, len(CERTAIN)):
        found = [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
        weak += found
        weak_roles += [role] * len(found)
    if weak and len(set(roles + weak_roles)) > 1:
        spans, role = np.array(certain + weak), np.array(roles + weak_roles)
        start, end = spans[:, 0], spans[:, 2]
        breaks = np.array([0, *(m.end() for m in SCOPE_BREAK.finditer(text)), len(text)])
        scope = np.searchsorted(breaks[1:-1], start, "right")
        low, high = np.maximum(start - reach, breaks[scope]), np.minimum(end + reach, breaks[scope + 1])
        near = np.stack([meets(start[role == r], end[role == r], low, high) for r in range(3)])
        counts = np.array([near[COMPLEMENTS[r], i].all() for i, r in enumerate(role)])
        if certain:  # what is certain already is not reported again as a candidate
            counts &= ~meets(start[:len(certain)], end[:len(certain)], start, end)
        certain += [part for part, linked in zip(weak, counts[-len(weak):]) if linked]
    return sorted(certain)


def find_credentials(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """Add ``credentials``: the parts of credentials in each whole text, by start.

    Each is a struct of ``kind``, ``start`` and ``end`` (code points, end
    exclusive). ``assign``, ``access`` and ``hex`` count anywhere; ``identifier``
    and ``secret`` only within ``reach`` characters of each other (or of a
    certain one), and ``endpoint`` only near both, always in one paragraph. A
    candidate that overlaps a certain find is left out. Null and empty texts
    have none, an empty table gives an empty one, and repeated rows stay. Other
    columns pass through (one named ``credentials`` is replaced).
    """
    part = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    column = T.StructField("credentials", T.ArrayType(part))

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            yield [pa.array([[{"kind": KINDS[k], "start": s, "end": e}
                              for s, k, e in find_parts(t.as_py() or "", reach)] for t in batch],
                            pa.list_(kind))]

    return append_columns(docs, text, [column], compute)
