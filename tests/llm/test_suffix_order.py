"""Suffix order and repeated strings against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coinframe.llm.suffix_order import repeated_starts, suffix_order


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
def test_equals_plain_sorting(alphabet):
    rng = random.Random(len(alphabet))
    for size in (1, 3, 9):
        for length in (1, 2, 30, 400):
            text = bytes(rng.choice(alphabet) for _ in range(length)) + bytes(size + 1)
            asked = np.array([rng.random() < 0.7 and i < length for i in range(len(text))])
            order = suffix_order(np.frombuffer(text, np.uint8), asked, size).tolist()
            assert sorted(order) == np.flatnonzero(asked).tolist()
            strings = [text[i:i + size] for i in order]
            assert strings == sorted(strings)
            marked = repeated_starts(np.frombuffer(text, np.uint8)[:length], asked[:length], size)
            assert marked.tolist() == [bool(asked[i]) and strings.count(text[i:i + size]) > 1 for i in range(length)]
