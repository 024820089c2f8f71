"""Maximal repeats of a suffix array, compared with a search that tries every string."""

from __future__ import annotations

import os
import random

import numpy as np

from tablekit.llm.byte_passages import ANY_LEFT, PIECE, WINDOW, earlier_windows, repeat_groups


def test_repeat_groups_match_brute_force():
    rng = random.Random(3)
    for _ in range(500):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(1, 4))]
        suffixes = sorted((text[i:], text[i - 1 : i] if i else "") for text in texts for i in range(len(text)))
        lefts = [ord(left) if left else ANY_LEFT for _, left in suffixes]
        prefixes = [0] + [len(os.path.commonprefix([a, b])) for (a, _), (b, _) in zip(suffixes, suffixes[1:])]
        expected = set()
        for repeat in {s[:n] for s, _ in suffixes for n in range(2, len(s) + 1)}:
            ranks = [r for r, (s, _) in enumerate(suffixes) if s.startswith(repeat)]
            longest = os.path.commonprefix([suffixes[r][0] for r in ranks])
            before = {lefts[r] for r in ranks}
            if len(ranks) > 1 and longest == repeat and (len(before) > 1 or ANY_LEFT in before):
                expected.add((len(repeat), ranks[0], ranks[-1] + 1))
        assert {tuple(row) for row in repeat_groups(np.array(prefixes), np.array(lefts), 2).tolist()} == expected
    assert len(repeat_groups(np.zeros(0, np.int64), np.zeros(0, np.int64), 2)) == 0


def test_windows_of_earlier_documents_with_zero_bytes():
    rng = random.Random(4)
    for trial in range(200):
        source = bytes(rng.choice(b"\0\0ab") for _ in range(120)) if trial % 2 else bytes(60) + b"a" * 60
        texts, owners = [], []
        for _ in range(rng.randint(1, 12)):
            begin, size = rng.randint(0, 40), rng.randint(WINDOW, PIECE)
            text = bytearray(source[begin : begin + size])
            text[rng.randrange(size)] = rng.choice(b"\0ab")
            texts.append(bytes(text))
            owners.append(rng.randint(0, 5))
        first: dict = {}
        for text, owner in zip(texts, owners):
            for at in range(len(text) - WINDOW + 1):
                window = text[at : at + WINDOW]
                first[window] = min(first.get(window, owner), owner)
        expected = [
            sum(1 << at for at in range(len(text) - WINDOW + 1) if first[text[at : at + WINDOW]] < owner)
            for text, owner in zip(texts, owners)
        ]
        pieces = np.array([list(text.ljust(PIECE, b"\0")) for text in texts], np.uint8)
        counts = np.array([len(text) - WINDOW + 1 for text in texts])
        assert earlier_windows(pieces, counts, np.array(owners)).tolist() == expected
