"""Quality rules whose cutoffs keep good documents with a stated certainty."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .measures import MEASURE_SCHEMA, measured
from .tables import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# At most this share of a stratum's good documents may be rejected, ...
FALSE_REJECTION = 0.02
# ... except with this probability over the draw of the labelled documents.
ERROR = 0.05
BINS = 1000
# The order in which cutoffs become stricter, (rule, from, to) in BINS steps: one
# rule after the other, first as far as hardly any prose reaches, then further.
PATH = [("symbols", 1000, 50), ("capitals", 1000, 300), ("repeated_lines", 1000, 500), ("long_words", 1000, 200), ("repeated_words", 1000, 150),
        ("symbols", 50, 20), ("capitals", 300, 150), ("long_words", 200, 130), ("repeated_lines", 500, 350), ("long_words", 130, 115), ("capitals", 150, 50), ("long_words", 115, 0)]


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def rule_levels() -> dict[str, Column]:
    """Each rule's measure of a defect in BINS steps, as its place on the PATH: how many steps are left when the rule first rejects it, or 0."""
    shares = {
        "symbols": _share("n_symbols", "word_chars"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "capitals": _share("n_upper", "n_letters"),
        "long_words": _share("word_chars", "n_words") / 50,
    }
    places: dict[str, list[Column]] = {name: [] for name in shares}
    left = sum(a - b for _, a, b in PATH)
    for name, a, b in PATH:
        level = F.ceil(F.least(shares[name], F.lit(1.0)) * BINS).cast("int")
        places[name].append(F.when(level > b, F.least(level, F.lit(a)) - a + left))
        left -= a - b
    return {name: F.greatest(F.lit(0), *found) for name, found in places.items()}


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most k hits in n draws that hit with probability p.

    Sums away from the mean, where the terms soon vanish, so that large n take little time.
    """
    below = k < n * p
    i = k if below else k + 1
    if not 0 <= i <= n:
        return 0.0 if below else 1.0
    term, total = exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p)), 0.0
    while term > total * 1e-17:
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p) if below else (n - i) * p / ((i + 1) * (1 - p))
        i += -1 if below else 1
    return total if below else 1 - total


def allowed_losses(n: int, limit: float, error: float) -> int:
    """The most of n good documents whose rejection still proves a rate of at most `limit`; -1 if none do."""
    return bisect_right(range(n + 1), error, key=lambda k: binomial_tail(k, n, limit)) - 1


def choose_cutoff(good: dict[int, int], bad: dict[int, int], limit: float, error: float) -> int | None:
    """A cutoff from the levels of good and bad labelled documents, or None if none is safe.

    Tries ever stricter cutoffs, as long as the exact binomial bound shows that
    it rejects at most `limit` of all good documents; stopping at the first
    failure needs no correction for the number of cutoffs. Of the safe ones, that
    with the largest surplus of rejected bad over rejected good documents counts,
    and the mildest of equals.
    """
    n_good, n_bad = sum(good.values()), sum(bad.values())
    lost = hit = 0
    allowed = allowed_losses(n_good, limit, error) if n_good else -1
    best, cutoff = 0.0, None
    for level in sorted({*good, *bad}, reverse=True):
        lost, hit = lost + good.get(level, 0), hit + bad.get(level, 0)
        if lost > allowed:
            break
        gain = hit / max(1, n_bad) - lost / n_good
        if gain > best:
            best, cutoff = gain, level - 1
    return cutoff


def provable(sizes: list[int], limit: float, error: float) -> tuple[int, float]:
    """The fewest good documents with which a stratum can have a cutoff, and the error left for each such stratum.

    With fewer, the bound fails even if no good document is rejected; the error
    is shared only among strata that have enough.
    """
    least, part, n = max(sizes, default=0) + 1, error, 0
    for size, strata in sorted(Counter(sizes).items(), reverse=True):
        n += strata
        if (1 - limit) ** size <= error / n:
            least, part = size, error / n
    return least, part


def quality_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Applies quality rules to documents (doc_id, text and a stratum column), one row per input row.

    labels: (doc_id, quality), 1 for good. The labelled documents' measures choose
    how far each stratum goes on the PATH of ever stricter cutoffs such that, with
    probability 1 - `error` for all strata together, the rules together reject at
    most `limit` of the good documents of any stratum. This takes some 150 good
    labels for one stratum and 220 each for four; strata with fewer get no cutoffs
    and lose nothing. Where good documents break a rule, later rules stay out. A
    doc_id labelled both good and bad is not used; a null stratum is one of its own.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rejected_by). See `measures.measure`.
    base_failed: fewer than 10 words, or over 20 % of them in repeated runs of five
    words. kept: neither that nor rejected by a rule; rejected_by names the rules.
    Null texts count as texts without words.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("(none)")).alias("stratum"), "text")
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema.fields[:2])}, {MEASURE_SCHEMA}"
    levels = rule_levels()
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measures = stored(rows.mapInArrow(measured, schema).withColumn("base_failed", base_failed).withColumns(levels), "measures")

    truth = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("good")).where("low = good").select("doc_id", "good")
    judged = measures.where("not base_failed").join(stored(truth, "labels"), "doc_id")
    sizes = judged.where("good = 1").groupBy(F.col("stratum").alias("s")).count()
    # No stratum with fewer good documents than this can have a cutoff, so they stay on the executors.
    sizes = sizes.where(F.col("count") >= int(log(error) / log(1 - limit)))
    least, chance = provable([n for _, n in sizes.collect()], limit, error)
    each = judged.select("stratum", "good", F.greatest(*levels).alias("level")).groupBy("stratum", "level", "good").count()
    counts: dict[str, tuple[dict, dict]] = {}
    for s, level, good, n in each.join(sizes.where(F.col("count") >= least).select("s"), F.col("stratum") == F.col("s"), "left_semi").collect():
        counts.setdefault(s, ({}, {}))[0 if good == 1 else 1][level] = n
    found = [(s, choose_cutoff(good, bad, limit, chance)) for s, (good, bad) in counts.items()]
    cutoffs = documents.sparkSession.createDataFrame([x for x in found if x[1] is not None], "s string, cutoff int")
    over = F.filter(F.array(*[F.when(F.col(r) > F.col("cutoff"), F.lit(r)) for r in levels]), lambda x: x.isNotNull())
    return (measures.join(F.broadcast(cutoffs), F.col("stratum") == F.col("s"), "left").withColumn("rejected_by", over)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by"))
