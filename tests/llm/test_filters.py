"""Decontamination, quality rules and classifier, languages and licences. All rows are made up for the tests."""

import time
from collections import Counter
from math import comb

import pytest
from plain import WORD
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import contaminated, without_benchmark
from ledgerlens.llm.jobs import scan_document_licenses
from ledgerlens.llm.language_id import identify_languages, train
from ledgerlens.llm.licenses import full_texts, scan_licenses
from ledgerlens.llm.quality_classifier import good_documents, judge_quality
from ledgerlens.llm.quality_rules import allowed_losses, binomial_tail, choose_cutoff, provable, quality_rules

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x"), (None, "a text without an id"), (904, "..."), (904, "...")]


def test_benchmark_items_are_found_and_clean_documents_stay(spark, documents, prose):
    items = [(i, prose(1000 + i, 20 + i).replace("\n", " ")) for i in range(6)] + [(7, None), (8, "too short"), (0, prose(1000, 20).replace("\n", " "))]
    long_item = items[5][1].split(" ")
    rows = [(i, prose(i)) for i in range(10)]
    rows += [(20 + i, f"{prose(50 + i)} {items[i][1]}\t{prose(70 + i, 8)}") for i in range(5)]
    rows += [(30, " ".join([*long_item[:-1], "changed"])), (31, " ".join(long_item[:12])), (20, rows[10][1]), (32, prose(3, 20_000) + " " + items[2][1])]
    table, benchmark = documents(rows + ODD), spark.createDataFrame(items, "item_id long, text string")
    expected = {(20, 0), (21, 1), (22, 2), (23, 3), (24, 4), (30, 5), (32, 2)}
    for block in (1_000_000, 40):
        found = contaminated(table, benchmark, block_shingles=block).collect()
        assert Counter((r.doc_id, r.item_id) for r in found) == Counter(expected)
    start = {r.doc_id: r.start for r in found}
    assert start[21] == 60 and start[30] == 0
    kept = without_benchmark(table, benchmark)
    assert kept.columns == table.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in rows + ODD if r[0] not in {d for d, _ in expected})
    assert contaminated(documents([]), benchmark).count() == 0
    assert contaminated(table, benchmark.limit(0)).count() == 0


def test_short_items_with_a_changed_phrase_are_found(spark, documents, prose):
    items = [(i, prose(3000 + i, 24, 24)) for i in range(100)]
    rows = [(i, f"{prose(i, 30)} {' '.join([*text.split(' ')[:-3], 'quite', 'other', 'words'])} {prose(200 + i, 30)}") for i, text in items]
    found = contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(100)]


def measures(text):
    """The measures of one text in plain Python."""
    w, lines = WORD.findall(text or ""), (text or "").split("\n")
    runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    inside = {i + k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(5)}
    again = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), again, len(inside)


def test_measures_equal_plain_python(spark, documents, prose):
    rows = ODD + [(1, prose(1) + "\n" + prose(1)), (2, "é# ü* \n é#\n\n é# ü* "), (3, "a a a a a a a"), (4, "#|<>　&& b"), (5, prose(5, 20_000))]
    found = quality_rules(documents(rows), spark.createDataFrame([], "doc_id long, quality int")).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *measures(t)) for i, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept != r.base_failed


def test_rules_reject_symbols_only_where_labels_prove_it_safe(spark, documents, prose):
    rows = [(i, prose(i, 12) + (" #a $b %c &d |e <f >g *h" if i % 4 == 0 else ""), "en") for i in range(1600)] + [(5000, prose(1, 12) + " #a $b %c &d |e <f >g *h", "xx")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1600)] + [(5, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules(documents(rows), labels, limit=0.05).collect()}
    assert [i for i in range(1600) if not found[i].kept] == list(range(0, 1600, 4))
    assert found[0].rejected_by == ["symbols"] and found[5000].kept


def test_small_languages_get_cutoffs_too(spark, documents, prose):
    rows = [(i, prose(i, 12) + (" #a $b %c &d |e <f >g *h" if i % 11 == 0 else ""), f"l{i % 4}") for i in range(1100)]
    labels = spark.createDataFrame([(i, int(i % 11 > 0)) for i in range(1100)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality_rules(documents(rows), labels).collect()}
    assert [i for i in range(1100) if not found[i] and i % 11] == []
    assert [i for i in range(0, 1100, 11) if found[i]] == []


def test_error_is_shared_among_strata_with_enough_labels():
    assert provable([150, 3, 3], 0.02, 0.05) == (150, 0.05)
    assert provable([2000, 220, 220, 220, 100], 0.02, 0.05) == (220, 0.0125)
    assert provable([100], 0.02, 0.05)[0] > 100


def test_cutoffs_use_the_exact_bound():
    assert binomial_tail(2, 9, 0.3) == pytest.approx(sum(comb(9, i) * 0.3**i * 0.7 ** (9 - i) for i in range(3)))
    assert choose_cutoff({0: 1000}, {500: 50}, 0.01, 0.05) == 499
    assert choose_cutoff({0: 50}, {500: 50}, 0.01, 0.05) is None
    assert choose_cutoff({}, {3: 5}, 0.01, 0.05) is None
    for n, p in ((9, 0.3), (200, 0.02), (40, 0.9)):
        exact = [sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) for k in range(n + 1)]
        assert [binomial_tail(k, n, p) for k in range(n + 1)] == pytest.approx(exact, abs=1e-12)
        assert allowed_losses(n, p, 0.05) == sum(x <= 0.05 for x in exact) - 1


def test_cutoffs_from_many_labels_take_little_time():
    begin = time.perf_counter()
    assert 1_970_000 < allowed_losses(100_000_000, 0.02, 0.05) < 2_000_000
    assert choose_cutoff({i: 250 for i in range(4000)}, {3990: 1000}, 0.02, 0.05) == 3989
    assert time.perf_counter() - begin < 5


def test_classifier_learns_words_and_keeps_every_row(spark, documents, prose):
    rows = [(i, prose(i, 40) + (" vile" if i % 3 == 0 else ""), "en", f"s{i % 4}") for i in range(600)]
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(400)] + [(1, True)], "doc_id long, good boolean")
    table = documents(rows + ODD)
    found = judge_quality(table, labels, F.col("source"), F.col("lang")).collect()
    assert len(found) == len(rows) + len(ODD)
    held_out = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in held_out) >= 0.95 * len(held_out)
    kept = good_documents(table, labels, F.col("source"), F.col("lang"))
    assert kept.columns == table.columns and kept.count() == sum(r.kept for r in found)
    assert judge_quality(table, labels.limit(0), F.col("source"), F.col("lang")).where("kept").count() == len(found)
    assert judge_quality(documents([]), labels, F.col("source"), F.col("lang")).count() == 0


def test_sparse_sections_are_judged_like_their_host(spark, documents, prose):
    """Hosts differ, the sections of one host don't: a section's own few documents say nothing."""
    rows = [(i, prose(i, 40) + (" vile" if bad else ""), f"{i % 97}", "low" if i % 2 else "high") for i in range(1200) for bad in [i % 20 < 12 if i % 2 else i % 20 == 0]]
    labels = spark.createDataFrame([(r[0], not r[1].endswith("vile")) for r in rows], "doc_id long, good boolean")
    found = judge_quality(documents(rows), labels, F.col("source"), F.col("lang")).select("host", "path", "site_rate").distinct().collect()
    low, high = ([r.site_rate for r in found if r.host == host] for host in ("low", "high"))
    assert max(low) - min(low) < 0.1 and max(high) - min(high) < 0.1 and max(low) < min(high) - 0.2


def test_languages_of_small_tables_and_columns_of_the_same_names(documents, prose):
    other = str.maketrans("bklmnrst", "dgfwvzpc")
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).translate(other), "aa" if i % 2 else "bb") for i in range(160)]
    table = documents(rows).withColumns({"letters": F.lit("mine"), "lang_pred": F.lit("old"), "score": F.lit("old")})
    found = identify_languages(table.where("doc_id >= 60"), train(table.where("doc_id < 60"))).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 95 and {r.letters for r in found} == {"mine"}


def test_languages(documents, prose):
    other = str.maketrans("bklmnrst", "dgfwvzpc")
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).translate(other).upper(), "aa" if i % 2 else "bb") for i in range(400)]
    table = documents(rows)
    network = train(table.where("doc_id < 300"))
    found = identify_languages(documents(rows[300:] + ODD), network).collect()
    known = [r for r in found if r.doc_id is not None and r.doc_id < 900]
    assert len(found) == 100 + len(ODD) and sum(r.lang == r.lang_pred for r in known) >= 95
    assert {r.lang_pred for r in found if r.doc_id in (900, 901, 902, 904)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)
    assert train(documents(ODD[:3])) is None
    assert identify_languages(table, None).where("lang_pred = 'und' and score = 0").count() == 400


def test_licences_and_their_inheritance(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "print(1)"), (3, "a/b/y.py", "# text\nLicensed under the Apache License, Version 2.0. More."),
             (4, "q/z.py", "nothing"), (5, "ab/w.py", "nothing"), (6, None, "Licensed under CC BY-NC 4.0."), (7, "a/b/n.py", None), (8, "top.py", "a license for nothing like this in any list"),
             (9, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), (7, "a/b/n.py", None)]
    found = Counter((r.file_id, tuple(r.licenses or ()), r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect())
    assert found == Counter([(1, ("MIT",), None), (2, ("GPL-3.0",), "a/b"), (3, ("Apache-2.0",), None), (4, (), None), (5, (), None), (6, ("CC-BY-NC-4.0",), None),
                             (7, ("GPL-3.0",), "a/b"), (7, ("GPL-3.0",), "a/b"), (8, (), None), (9, ("GPL-3.0",), None)])
    assert scan_licenses(spark.createDataFrame([], "file_id long, path string, text string")).count() == 0


def test_whole_licence_files_and_spdx_lines(spark):
    texts = dict(full_texts())
    assert {"MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0"} <= set(texts)
    files = [(i, f"{name}/LICENSE", f"Copyright (c) 2020 Some Person and others\n\n{text}") for i, (name, text) in enumerate(texts.items())]
    files += [(100 + i, f"{name}/src/a.py", "print(1)") for i, name in enumerate(texts)]
    files += [(200, "MIT/b.py", "# SPDX-License-Identifier: Apache-2.0\nprint(1)"), (201, "c.c", "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT) */"),
              (202, "d.c", "// SPDX-License-Identifier: Zlib"), (203, "e.c", "<!-- SPDX-License-Identifier: GPL-3.0+ --> text")]
    found = {r.file_id: (r.licenses, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    for i, name in enumerate(texts):
        assert found[i] == ([name], None) and found[100 + i] == ([name], name)
    assert [found[k][0] for k in range(200, 204)] == [["Apache-2.0"], ["GPL-2.0", "MIT"], ["Zlib"], ["GPL-3.0"]]


def test_documents_inherit_what_is_stated_for_their_whole_site(spark, scratch):
    rows = [(1, "a", "en", "Home\nUnless otherwise noted, content on this site is licensed under CC BY 4.0.\nRead more"), (2, "a", "en", "some words"), (3, "a", "en", None),
            (4, "a", "en", "Released under the MIT License."), (5, "a", "de", "some words"), (6, "b", "en", "The source code of this site is released under the MIT License."),
            (7, "b", "en", "some words"), (8, "c", "en", "Licensed under CC BY 4.0."), (9, "c", "en", "some words"), (10, None, None, "This site is licensed under CC BY-NC 4.0."),
            (11, None, None, "some words"), (12, "d", None, "This website is released under the MIT License. The pictures are not. Licensed under the Apache License, Version 2.0."), (13, "d", "fr", "some words")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.path, r.licenses, r.inherited_from) for r in scan_document_licenses(spark, scratch).collect()}
    assert len(found) == len(rows) and found[6][2] is None
    assert {k: found[k] for k in found if k != 6} == {
        1: ("a/en/1", ["CC-BY-4.0"], None), 2: ("a/en/2", ["CC-BY-4.0"], "a/en"), 3: ("a/en/3", ["CC-BY-4.0"], "a/en"), 4: ("a/en/4", ["MIT"], None), 5: ("a/de/5", None, None),
        7: ("b/en/7", None, None), 8: ("c/en/8", ["CC-BY-4.0"], None), 9: ("c/en/9", None, None), 10: ("10", ["CC-BY-NC-4.0"], None), 11: ("11", None, None),
        12: ("d/12", ["Apache-2.0", "MIT"], None), 13: ("d/fr/13", ["MIT"], "d")}


GNU_HEADER = """This {thing} is free software; you can redistribute it and/or
modify it under the terms of the GNU {name}
Public License as published by the Free Software Foundation; either
version {version} of the License, or (at your option) any later version.

This {thing} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
{name} Public License for more details.

You should have received a copy of the GNU {name} Public License
along with this {thing}; if not, see <https://www.gnu.org/licenses/>."""
HEADERS = {
    "GPL-2.0": GNU_HEADER.format(thing="program", name="General", version="2"),
    "GPL-3.0": GNU_HEADER.format(thing="program", name="General", version="3"),
    "LGPL-2.1": GNU_HEADER.format(thing="library", name="Lesser General", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(thing="library", name="Lesser General", version="3"),
    "AGPL-3.0": GNU_HEADER.format(thing="program", name="Affero General", version="3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
}
STYLES = {"/*": " * ", "#": "# ", "//": "// ", "--": "-- ", "<!--": "", '"""': ""}


def test_file_headers_in_comments_wrapped_and_on_one_line(spark):
    whole = dict(full_texts())
    headers = HEADERS | {name: whole[name] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")}
    files, expected = [], {}
    for name, header in headers.items():
        texts = [f"{begin}\n" + "\n".join(mark + line for line in header.split("\n")) + "\n\nprint(1)\n" for begin, mark in STYLES.items()]
        for text in [*texts, "# " + " ".join(header.split()) + "\nprint(1)", header.replace("\n", "\r\n")]:
            expected[len(files)] = [name]
            files.append((len(files), f"src/{len(files)}.txt", text))
    for text, names in [("Some words before\nLicensed under CC BY 4.0.\nmore words", ["CC-BY-4.0"]), ("Released under the MIT License\nLicensed under the Apache License v2", ["Apache-2.0", "MIT"])]:
        expected[len(files)] = names
        files.append((len(files), "a.txt", text))
    found = {r.file_id: r.licenses for r in scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert {k: (found[k], v) for k, v in expected.items() if found[k] != v} == {}
