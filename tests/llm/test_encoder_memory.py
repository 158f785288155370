"""The encoder's memory of pieces stays small, as workers keep it while other jobs run."""

from __future__ import annotations

import sys

from shelfwise.llm.byte_pairs import BytePairCoder


def test_rare_pieces_do_not_pile_up():
    coder = BytePairCoder({byte: bytes([byte]) for byte in range(256)})
    most = 0
    for start in range(0, 500_000, 1000):
        text = " ".join(map(str, range(start, start + 1000)))
        assert coder.decode(coder.encode(text)) == text.encode()
        most = max(most, len(coder.pieces))
    assert most * (sys.getsizeof(" 123456") + sys.getsizeof(bytes(28))) < 30e6
