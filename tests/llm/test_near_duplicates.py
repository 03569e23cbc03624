from collections import Counter

import pytest
from plain import jaccard, shingles
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.near import marked, with_marks
from ledgerlens.llm.ngram_join import near_duplicates, one_of_each, prefix_length


def brute_force(rows, threshold=0.8):
    """Expected (doc_id, class_id, n_links) rows from comparing all pairs."""
    sets, group = [shingles(r[1]) for r in rows], list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and jaccard(a, b) >= threshold:
                links[i] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            first[g] = min(first.get(g, r[0]), r[0])
    return Counter((r[0], first.get(g, r[0]) if s else r[0], n) for r, g, s, n in zip(rows, group, sets, links))


@pytest.fixture(scope="module")
def rows(prose):
    out = []
    for i in range(12):
        text = prose(i, 80)
        words = text.split(" ")
        for k in range(i % 5):
            out.append((100 + 10 * i + k, " ".join(words[:k] + ["other"] + words[k + 1:])))
        out.append((i, text))
    out += [(500, None), (501, ""), (502, " \n\t"), (503, "two words"), (504, "two  words"), (505, "two"), (0, out[0][1]), (0, out[0][1]), (None, out[3][1]), (506, prose(99, 30_000)), (507, prose(99, 30_000) + " end")]
    return out


def test_equals_a_comparison_of_all_pairs(rows, documents):
    found = near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == brute_force(rows)


def test_large_group_is_compared_in_tiles(prose, documents):
    words = prose(1, 100).split(" ")
    rows = [(i, " ".join([*words[:i % 90], f"w{i}", *words[i % 90:]])) for i in range(300)]
    found = near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == brute_force(rows)


def test_keeps_one_row_of_each_class_and_all_columns(rows, documents):
    table = documents(rows)
    kept = one_of_each(table)
    assert kept.columns == table.columns
    blank = [r[0] for r in rows if not shingles(r[1])]
    classes = {c for _, c, _ in brute_force(rows)} - set(blank)
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*classes, *blank])


def test_groups_that_share_an_id_or_have_none_each_keep_a_row(documents, prose):
    a, b, c, d = (prose(i) for i in range(4))
    table = documents([(None, a), (None, a), (None, b), (None, b), (1, c), (2, c), (1, d), (3, d)])
    assert Counter((r.doc_id, r.text) for r in one_of_each(table).collect()) == Counter([(None, a), (None, b), (1, c), (1, d)])


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert one_of_each(documents([])).count() == 0


def test_prefix_is_shortened_to_the_target_recall():
    assert prefix_length(0.8, trees=24, recall=0.9999) == 5
    assert prefix_length(0.8, trees=24, recall=0.9) > prefix_length(0.8, trees=24, recall=0.999999)
    assert prefix_length(0.1, trees=2) == 1


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(900, 905), (905, 905), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 905: 900}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_marks_pass_all_items_and_few_others(spark):
    hashed = spark.range(20_000).select(F.xxhash64("id").alias("item"), F.col("id").alias("text"))
    passed = {r.text for r in marked(hashed, hashed.where("text % 10 = 0")).collect()}
    assert set(range(0, 20_000, 10)) <= passed and len(passed) < 2_010
    assert marked(hashed, hashed.limit(0)).count() == 0


def test_marks_find_items_without_moving_texts(spark):
    texts = spark.range(-500, 500).select(F.xxhash64("id").alias("item"), "id")
    found = with_marks(texts, texts.where("id % 10 = 0").select("item"))
    rows = found.collect()
    assert len(rows) == 1000 and all(r.marked for r in rows if r.id % 10 == 0)
    assert sum(r.marked for r in rows) < 110
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
    assert not any(r.marked for r in with_marks(texts, texts.where("false").select("item")).collect())
