"""Numbers that describe how a text is written: its characters, repetition and line structure."""

from __future__ import annotations

import numpy as np

from trailwatch.llm.shingles import chunks, word_hashes

STATISTICS = ("words", "word_length", "upper_case", "digits", "sentence_marks", "shouting", "symbols", "distinct_words",
              "repeated_next", "most_frequent_word", "repeated_lines", "line_length")

_CLASSES = np.full(256, 0, np.uint8)
_CLASSES[128:192] = 7  # second and later bytes of a character
for _code, _bytes in ((1, range(65, 91)), (2, range(48, 58)), (3, b".,;:'\"()-"), (4, b"!?"), (6, b" \t\n\v\f\r")):
    _CLASSES[list(_bytes)] = _code
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and _CLASSES[b] == 0]] = 5


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text, shares as square roots and sizes as logarithms; zeros for an empty text."""
    rows = []
    for run in chunks(texts):
        hashes, counts = word_hashes(run)
        end = 0
        for text, n in zip(run, counts.tolist(), strict=True):
            begin, end = end, end + n
            if not n:
                rows.append([0.0] * len(STATISTICS))
                continue
            kinds = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=8)
            characters = len(text) - kinds[7]
            visible = max(1, characters - kinds[6])
            words = hashes[begin:end]
            ordered = np.sort(words)
            edges = np.flatnonzero(np.diff(ordered)) + 1
            lines = [line for line in text.split(b"\n") if line.strip()]
            shares = [kinds[1] / visible, kinds[2] / visible, kinds[3] / visible, kinds[4] / visible, kinds[5] / visible,
                      (len(edges) + 1) / n, np.count_nonzero(words[1:] == words[:-1]) / n,
                      np.diff(edges, prepend=0, append=n).max() / n, 1 - len(set(lines)) / len(lines)]
            rows.append([np.log1p(n), np.log(visible / n), *np.sqrt(shares), np.log(characters / len(lines))])
    return np.array(rows, np.float64).reshape(-1, len(STATISTICS))
