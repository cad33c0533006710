"""Test vectorized span hashing against the xxhash library."""

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from lodgestar.llm.hashing import hash_spans


@pytest.mark.parametrize("size", [0, 1, 3, 4, 8, 9, 16, 17, 300])
@pytest.mark.parametrize("alphabet", [range(256), [0, 255]])
def test_hash_spans_matches_xxhash(size, alphabet):
    data = np.random.default_rng(size).choice(alphabet, size).astype(np.uint8)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxh3_64_intdigest(data[start:end].tobytes()) for start, end in zip(starts, ends)
    ]
    assert hash_spans(data, starts, ends).tolist() == expected
