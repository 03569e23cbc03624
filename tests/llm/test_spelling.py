import random

import pytest

from ledgerlens.llm.spelling import count_words, near_words, spelling_variants


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(counts, factor=5):
    """Expected rows from comparing all pairs of words."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= factor * counts[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(400)}
    words |= {"a" * 3_000, "a" * 3_001, "a" * 2_999 + "b", "colour", "color", "colr"}
    return {w: draw.choice([5, 6, 30, 150, 1000]) for w in sorted(words)}


# Small states make the pairs part at several letters before an automaton takes over.
@pytest.mark.parametrize("state_words", [10_000, 150, 12, 1])
def test_equals_a_comparison_of_all_pairs(spark, counts, state_words):
    if state_words == 1:
        counts = {w: n for w, n in counts.items() if len(w) < 7}
    vocabulary = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert set(map(tuple, spelling_variants(vocabulary, state_words=state_words).collect())) == brute_force(counts)


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert near_words(none).collect() == [] and spelling_variants(none).collect() == []


def test_counts_words_of_whole_texts(documents):
    rows = [(1, "Letter letter LETTER, été-étéété x1letter2"), (1, "Letter letter LETTER, été-étéété x1letter2"), (2, None), (3, ""), (4, "ÉTÉÉTÉ " + "short " * 9)]
    found = {r.word: r.n for r in count_words(documents(rows), min_length=6, min_count=2).collect()}
    assert found == {"letter": 8, "étéété": 2}
    # Only the capitals A to Z become small letters.
    assert {r.word for r in count_words(documents(rows), 5, 1).collect()} == {"letter", "étéété", "ÉtÉÉtÉ", "short"}
