"""Plain-Python counterparts of what the operators compute."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=5):
    """The set of word runs of a text, in plain Python."""
    w = WORD.findall(text or "")
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def jaccard(a, b):
    return len(a & b) / len(a | b)
