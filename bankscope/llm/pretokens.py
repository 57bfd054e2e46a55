"""Splitting of texts into pre-tokens, the pieces that byte-level BPE merges one by one."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import regex

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Letters and digits new in Unicode 17, as ranges. The tokenizer libraries follow Unicode 16 and take
#: them for symbols; the regex module already knows them.
NEWER = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F),
    (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2),
    (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7),
    (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1),
    (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3),
    (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20), (0x18D80, 0x18DF2),
    (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE),
    (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF),
    (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
)
_newer = regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in NEWER) + "]")


def pretokens(text: str) -> list[str]:
    """The pieces of a text, in order; joined, they give the text again."""
    if text.isascii() or not _newer.search(text):
        return SPLIT.findall(text)
    symbols = _newer.sub("\N{WHITE STAR}", text)
    return [text[m.start():m.end()] for m in SPLIT.finditer(symbols)]


def _span_pretokens(span: str) -> list[str] | None:
    """The pre-tokens of a span; none if white space lies at its edges, but for the space it was cut before."""
    word = span[1:] if span[0] == " " else span
    if word.isalpha():
        return [span]
    if word[:-1].isalpha() and word[-1] in ".,":
        return [span[:-1], word[-1]]
    return pretokens(span) if word and not word[0].isspace() and not word[-1].isspace() else None


def split_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """The spans of all texts as numbers, how many each text has, and each different span's pre-tokens.

    A pre-token always starts at a single space between two words. Texts are cut there, and spans that
    repeat are split once. A space beside other white space may belong to the run around it, so a text
    that has one stays a single span. Empty texts have no spans.
    """
    number: defaultdict[str, int] = defaultdict(count().__next__)
    rows = []
    for text in texts:
        first, *rest = text.split(" ")
        cut = [first, *map(" ".__add__, rest)] if first else [text] if text else []
        rows.append(np.fromiter(map(number.__getitem__, cut), np.int64, len(cut)))
    pieces = list(map(_span_pretokens, number))
    uncut = np.array([p is None for p in pieces], bool)
    if uncut.any():
        for i, row in enumerate(rows):
            if uncut[row].any():
                rows[i] = np.array([len(pieces)])
                pieces.append(pretokens(texts[i]))
    return (np.concatenate([*rows, np.zeros(0, np.int64)]), np.array([len(r) for r in rows], np.int64),
            [p or [] for p in pieces])
