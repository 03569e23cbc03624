"""Groups of spelling variants: words one edit apart, of which one is far more frequent.

Near words are found by composing automata: the minimised acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again. Every path
of the composition spells a pair of near words. Its states split the work: words
that begin alike lead to one state, and the tasks each enumerate the pairs that
part after it. States with too many words for a task are left one letter later,
and the pairs that part right there are matched by the rest of the word instead.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SMALL_LETTERS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MIN_LENGTH, MIN_COUNT = 6, 5
# A form has at least so many times the occurrences of its variant.
FACTOR = 5
# Words of one task's acceptor, and distinct words that a counting task holds.
STATE_WORDS = 1 << 13
HELD_WORDS = 1 << 17


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The frequent words of whole texts (column `text`): (word, n).

    Words are runs of Latin letters, capitals A to Z read as small ones, of at
    least `min_length` letters and `min_count` occurrences. Null texts have none.
    """
    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            small: Counter = Counter()
            for word, n in held.items():
                small[word.translate(SMALL_LETTERS)] += n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(small.keys(), pa.string()), pa.array(small.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(w for w in map(re.Match.group, RUN.finditer(text.as_py() or "")) if len(w) >= min_length)
                if len(held) > HELD_WORDS:
                    yield counted()
        yield counted()
    counts = documents.select("text").mapInArrow(mapper, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimal automaton of some sorted words.

    States are numbered, each after those it leads to; `next[q]` gives for each
    letter the next state and the number of words of q before it, `words[q]` the
    number of words that q accepts. So a path also yields its word's position.
    """

    def __init__(self, words: list[str]):
        self.next: list[dict[str, tuple[int, int]]] = []
        self.ends: list[bool] = []
        self.words: list[int] = []
        known: dict[tuple, int] = {}
        ends, edges = [False], [[]]
        before = ""

        def close(depth: int) -> None:
            while len(ends) > depth + 1:
                state = self._state(known, ends.pop(), edges.pop())
                edges[-1].append((before[len(ends) - 1], state))

        for word in words:
            depth = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                depth += 1
            close(depth)
            ends.extend([False] * (len(word) - depth))
            edges.extend([] for _ in range(len(word) - depth))
            ends[-1], before = True, word
        close(0)
        self.start = self._state(known, ends[0], edges[0])

    def _state(self, known: dict[tuple, int], ends: bool, edges: list[tuple[str, int]]) -> int:
        key = (ends, *edges)
        if key not in known:
            at, after = int(ends), {}
            for letter, state in edges:
                after[letter] = (state, at)
                at += self.words[state]
            known[key] = len(self.next)
            self.next.append(after)
            self.ends.append(ends)
            self.words.append(at)
        return known[key]


class OneEdit:
    """An acceptor composed with one edit and itself."""

    def __init__(self, acceptor: Acceptor):
        self.of = acceptor
        self.found: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def _steps(self, a: int, b: int, but: str = "") -> list[tuple[int, int, int, int]]:
        """The pairs of states that one more letter leads to, with the words before them."""
        p, q = self.of.next[a], self.of.next[b]
        return [(*p[c], *q[c]) for c in (p if len(p) < len(q) else q) if c in p and c in q and c != but]

    def same(self, a: int, b: int, but: str = "") -> list[tuple[int, int]]:
        """Positions of the words that states a and b both accept, except those beginning with `but`."""
        pending = [(x, y) for x, _, y, _ in self._steps(a, b, but)]
        while pending:
            pair = pending[-1]
            if pair in self.found:
                pending.pop()
            elif pair[0] == pair[1]:
                self.found[pair] = [(i, i) for i in range(self.of.words[pair[0]])]
            else:
                missing = [(x, y) for x, _, y, _ in self._steps(*pair) if (x, y) not in self.found]
                if missing:
                    pending.extend(missing)
                else:
                    self.found[pair] = self._joined(*pair)
        return self._joined(a, b, but)

    def _joined(self, a: int, b: int, but: str = "") -> list[tuple[int, int]]:
        out = [(0, 0)] if self.of.ends[a] and self.of.ends[b] else []
        for x, before, y, other in self._steps(a, b, but):
            out += [(before + i, other + j) for i, j in self.found[x, y]]
        return out

    def edits(self, state: int) -> list[tuple[int, int]]:
        """Positions of the words of a state that part at their first letter and are one edit apart."""
        after, out = list(self.of.next[state].items()), []
        for k, (letter, (a, before)) in enumerate(after):
            # A letter less; the longer word's next letter differs, or they would part later.
            out += [(before + i, j) for i, j in self.same(a, state, letter)]
            for _, (b, other) in after[k + 1:]:
                out += [(before + i, other + j) for i, j in self.same(a, b)]
        return out

    def pairs(self) -> np.ndarray:
        """The positions of all pairs of near words, each pair once, as an array of two columns."""
        # Where the words of each path to a state begin: all of them have the state's edits.
        begins: list[list[np.ndarray]] = [[] for _ in self.of.next]
        begins[self.of.start].append(np.zeros(1, np.int64))
        out = [np.zeros((0, 2), np.int64)]
        for state in range(self.of.start, -1, -1):
            if begins[state]:
                at = np.concatenate(begins[state])
                begins[state] = []
                for following, before in self.of.next[state].values():
                    begins[following].append(at + before)
                edits = self.edits(state)
                if edits:
                    out.append((at[:, None, None] + np.array(edits)[None]).reshape(-1, 2))
        return np.concatenate(out)


def _near_in_group(group: pa.Table) -> pa.Table:
    """Each word's number of near words, and the most frequent of them, among words that begin alike."""
    group = group.take(pa.array(np.argsort(np.array(group["word"].to_pylist(), object), kind="stable")))
    words, rarity = group["word"].to_pylist(), group["rarity"].to_numpy()
    both = OneEdit(Acceptor(words)).pairs()
    both = np.concatenate([both, both[:, ::-1]])
    order = np.lexsort((both[:, 1], rarity[both[:, 1]], both[:, 0]))
    of, first, n = np.unique(both[order, 0], return_index=True, return_counts=True)
    best = both[order][first, 1]
    return pa.table({"word": group["word"].take(pa.array(of)), "n_near": pa.array(n.astype(np.int64)), "rarity": pa.array(rarity[best]), "near": group["word"].take(pa.array(best))})


def near_words(vocabulary: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """For words (word, n) that have near words: their number, and the most frequent one with its n.

    Returns (word, n_near, form, form_n). Near words differ by one inserted, deleted or
    replaced letter; of equally frequent ones the first in code-point order is taken.
    """
    rest = vocabulary.select("word", (-F.col("n")).alias("rarity"))
    total, found, alone, letters = rest.count(), [], [], 0
    while True:
        rest = rest.withColumn("start", F.substring("word", 1, letters))
        large = rest.groupBy("start").agg(F.count("*").alias("size")).where(F.col("size") > state_words).select("start", F.lit(True).alias("large"))
        rest = stored(rest.join(large, "start", "left"), "starts")
        alone.append(rest.where("large is null").drop("large"))
        rest = rest.where("large").drop("large")
        if rest.isEmpty():
            break
        found.append(_parting_at(rest, letters))
        letters += 1
    groups = alone[0]
    for more in alone[1:]:
        groups = groups.unionByName(more)
    # A number of its own keeps Spark from merging these small but busy partitions.
    tasks = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // state_words)
    near = groups.repartition(tasks, "start").groupBy("start").applyInArrow(_near_in_group, "word string, n_near long, rarity long, near string")
    for more in found:
        near = near.unionByName(more)
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rarity")).alias("form_n"))


def _parting_at(words: DataFrame, at: int) -> DataFrame:
    """Near words of which the first `at` letters agree and the next ones do not.

    Such words agree again after the edit. Words with the same letters around it
    differ in one letter at most, so there are no more of them than letters.
    """
    def rest(skipped: int):
        return F.substring("word", at + 1 + skipped, 1 << 30).alias("rest")
    letter = F.substring("word", at + 1, 1).alias("letter")
    without = words.where(F.length("word") > at).select("start", rest(1), "rarity", "word", letter)
    keyed = without.unionByName(words.select("start", rest(0), "rarity", "word", F.lit("").alias("letter")))
    alike = keyed.groupBy("start", "rest").agg(F.collect_list(F.struct("rarity", "word", "letter")).alias("words")).where(F.size("words") > 1)
    each = alike.select("rest", "words", F.explode("words").alias("one"))
    # A word with a letter more parts here only if that letter is not also the next one.
    later = F.substring("rest", 1, 1)

    def parts(other):
        return (other["letter"] != F.col("one.letter")) & (F.concat(other["letter"], F.col("one.letter")) != later)
    near = each.select(F.col("one.word").alias("word"), F.filter("words", parts).alias("others")).where(F.size("others") > 0)
    best = F.array_min(F.transform("others", lambda o: F.struct(o["rarity"].alias("rarity"), o["word"].alias("near"))))
    return near.select("word", F.size("others").cast("long").alias("n_near"), best.alias("best")).select("word", "n_near", "best.rarity", "best.near")


def spelling_variants(vocabulary: DataFrame, factor: int = FACTOR, state_words: int = STATE_WORDS) -> DataFrame:
    """Every word (word, n) with the word that it is a variant of: (word, form, root, n, n_near, form_n).

    `form` is the most frequent near word if it occurs at least `factor` times as
    often, else null. `root` follows forms to the last one; a word without a form is
    its own root. An empty vocabulary gives an empty result. Words are expected once
    each, and not null, as `count_words` gives them; other columns are left out.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    near = stored(near_words(vocabulary, state_words), "near")
    forms = vocabulary.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[
        F.when(F.col("form_n") >= factor * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")])
    forms = stored(forms, "forms")
    # Every round doubles the steps taken. Counts grow with each step, so there are few.
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left"), "roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
