"""The column-wise suffix order against a comparison of all suffixes."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import repeats
from reelrank.llm.collection_index import common_prefixes, repeated_starts


def shared(x, y):
    n = 0
    while n < min(len(x), len(y)) and x[n] == y[n]:
        n += 1
    return n


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=20), min_size=1, max_size=7),
       st.integers(2, 9))
def test_common_prefixes(strings, most):
    text = np.array(sum(strings, []), np.uint16)
    found = common_prefixes(text, np.array([len(s) for s in strings]), most)
    suffixes = [s[i:] for s in strings for i in range(len(s))]
    wanted = [max([min(shared(a, b), most) for j, b in enumerate(suffixes) if j != i] or [0])
              for i, a in enumerate(suffixes)]
    assert found.tolist() == wanted


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", min_size=16, max_size=60), min_size=1, max_size=6))
def test_repeated_starts(texts):
    strings = [t.encode() for t in texts]
    windows = [s[i:i + 16] for s in strings for i in range(len(s) - 15)]
    for s, found in zip(strings, repeated_starts(strings, 16)):
        assert found.tolist() == [len(s) - i >= 16 and windows.count(s[i:i + 16]) > 1
                                  for i in range(len(s))]


def test_long_texts_are_handled_in_little_memory():
    rng = np.random.default_rng(2)
    texts = ["".join(map(chr, rng.integers(97, 123, 1_000_000))) for _ in range(5)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts)], names=["row", "text"])
    tracemalloc.start()
    strings = sum(pc.sum(found["strings"]).as_py() for found in repeats._stretches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert strings == 5 * (1_000_000 - repeats.LENGTH + 1)
    assert peak < 150_000_000
