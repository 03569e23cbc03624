"""Repeated passages, token ids, archives and chats. All rows are made up for the tests."""

import gzip
import io
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm import warc
from ledgerlens.llm.chat import format_conversations
from ledgerlens.llm.jobs import model_bytes
from ledgerlens.llm.paragraph_dedup import repeated_paragraphs, tune_bands, without_repeats
from ledgerlens.llm.pieces import decode_column, encode_column


def test_repeated_paragraphs_are_cut_and_others_stay(documents, prose):
    shared, own = prose(1, 60, 60), [prose(10 + i, 40, 40) for i in range(8)]
    near = " ".join([*shared.split(" ")[:-1], "end"])
    rows = [(i, f"{own[i]}\nshort line\n{shared if i % 2 else near}") for i in range(6)]
    rows += [(50, f"{own[6]}\n{own[6]}"), (60, None), (61, ""), (62, "\n\n"), (63, shared), (None, own[7])]
    found = {(r.doc_id, r.paragraph): (r.kept_doc_id, r.kept_paragraph) for r in repeated_paragraphs(documents(rows), min_words=20).collect()}
    assert found == {**{(i, 2): (0, 2) for i in range(1, 6)}, (50, 1): (50, 0), (63, 0): (0, 2)}
    table = documents(rows)
    cut = {r.doc_id: r for r in without_repeats(table, min_words=20).collect()}
    assert without_repeats(table).columns == table.columns and len(cut) == len(rows)
    assert cut[0].text == rows[0][1] and cut[1].text == f"{own[1]}\nshort line" and cut[50].text == own[6]
    assert (cut[60].text, cut[61].text, cut[62].text, cut[63].text) == (None, "", "\n\n", "")
    assert cut[1].n_chars == len(cut[1].text)
    assert repeated_paragraphs(documents([])).count() == 0
    bands, depth = tune_bands(0.8, 30, 0.999)
    assert 1 - (1 - 0.8**depth) ** bands >= 0.999


def test_passages_inside_longer_lines_are_cut(documents, prose):
    shared, own = prose(1, 50, 50), [prose(10 + i, 150, 150).split(" ") for i in range(4)]
    rows = [(i, " ".join([*own[i][:30 * i], shared, *own[i][30 * i:]])) for i in range(4)]
    found = {r.doc_id: r for r in repeated_paragraphs(documents(rows)).collect()}
    assert {i: (r.paragraph, r.kept_doc_id, r.kept_paragraph) for i, r in found.items()} == {i: (0, 0, 0) for i in range(1, 4)}
    cut = {r.doc_id: r.text.split(" ") for r in without_repeats(documents(rows)).collect()}
    assert " ".join(cut[0]) == rows[0][1]
    for i, r in found.items():
        assert 30 * i <= r.first_word <= 30 * i + 10 and 30 * i + 40 <= r.first_word + r.n_words <= 30 * i + 50
        words = rows[i][1].split(" ")
        assert cut[i] == words[:r.first_word] + words[r.first_word + r.n_words:]


def longest_earlier_runs(rows, least):
    """Words (doc_id, place in the text) of passages of at least `least` words that occur in an earlier place, from comparing all places."""
    first, found = {}, set()
    for doc_id, text in rows:
        words = (text or "").split()
        for at in range(len(words) - least + 1):
            run = tuple(words[at:at + least])
            if first.setdefault(run, (doc_id, at)) != (doc_id, at):
                found |= {(doc_id, k) for k in range(at, at + least)}
    return found


def test_passages_over_several_lines_equal_a_search_of_all_places(documents, prose):
    # Lines break in other places in each copy.
    rows, draw = [], random.Random(5)
    shared = [prose(100 + k, 50 + 3 * k, 1000).split() for k in range(12)]
    for i in range(60):
        words = prose(i, 80, 1000).split()
        # Two passages with words of the document's own around them.
        at = draw.randrange(1, 40)
        words = [*words[:at], *shared[i % 12], *words[at:at + 30], *shared[(i * 5 + 1) % 12], *words[at + 30:]]
        rows.append((i, "".join(w + draw.choice(["\n", "\n\n", *[" "] * 12]) for w in words)))
    rows += [(100, None), (101, ""), (102, "\n \n")]
    rows.append(rows[30])
    lines = {i: [len(line.split()) for line in (t or "").split("\n")] for i, t in rows}
    found = set()
    for r in repeated_paragraphs(documents(rows)).collect():
        begin = sum(lines[r.doc_id][:r.paragraph]) + r.first_word
        assert r.first_word + r.n_words <= lines[r.doc_id][r.paragraph] and (r.kept_doc_id, r.kept_paragraph) < (r.doc_id, r.paragraph)
        found |= {(r.doc_id, k) for k in range(begin, begin + r.n_words)}
    assert found <= longest_earlier_runs(rows[:-1], 10)
    # Up to ten words at either end may stay.
    due = longest_earlier_runs(rows[:-1], 50)
    assert {(i, k) for i, k in due if {(i, k + d) for d in range(-10, 11)} <= due} <= found


def test_token_ids_equal_the_library_and_decode_exactly(documents, prose):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    draw, model = random.Random(5), model_bytes()
    rows = [(i, "".join(draw.choice("abcdeinorst  th-.,01\n\tÉéü 日本😀") for _ in range(draw.randint(1, 80)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "     "), (903, prose(1, 20_000)), (904, "a" * 3000), (905, "\x00 x"), (905, "\x00 x")]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_column(documents(rows).withColumn("token_ids", F.lit("replaced")), model, restored="exact")
    found = decode_column(encoded, model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.token_ids == (None if r.text is None else library.encode(r.text))
        assert r.decoded == r.text and r.exact


def test_archives_return_every_page_wherever_ranges_are_cut(spark, scratch):
    draw = random.Random(2)
    html = [None, "", "same é", "same é", "same é", *("".join(draw.choice("abc<>") for _ in range(draw.randint(1, 3000))) for _ in range(60)), "x" * 300_000]
    pages = spark.createDataFrame([(i, None if i == 7 else f"http://a.b/{i} ü", h) for i, h in enumerate(html)], "page_id long, url string, html string").repartition(2)
    files = warc.write_archives(pages, f"{scratch}/warc")
    for split in (977, 64 << 20):
        found = warc.read_archives(spark, files, split).select("*", warc.page_id("record_id").alias("page"), warc.page_id("refers_to").alias("first")).collect()
        assert sorted(r.page for r in found) == list(range(len(html)))
        for r in found:
            payload, first = (html[r.page] or "").encode(), next(i for i, h in enumerate(html) if (h or "") == (html[r.page] or ""))
            assert r.payload_bytes == len(payload)
            assert (r.record_type, r.first) == (("response", None) if first == r.page else ("revisit", first))
            assert r.payload == (payload if first == r.page else b"")
    for row in files.collect():
        with open(row.path, "rb") as file:
            assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")


def test_range_reader_passes_over_chance_matches():
    record = warc.format_record(1, "http://a", b"body", "D", None)
    noise = warc.MAGIC + b"\x00junk" + gzip.compress(b"no record at all")
    data = record + noise + record
    found = [list(warc.records(io.BytesIO(data), a, min(len(data), a + 7))) for a in range(0, len(data), 7)]
    assert sum(map(len, found)) == 2


def test_records_with_long_addresses_are_read():
    draw = random.Random(3)
    for length in (70_000, 300_000):
        url = "http://a/" + "".join(draw.choice("abcdefghijklmnop0123456789") for _ in range(length))
        data = warc.format_record(1, url, b"body", "D", None) + warc.format_record(2, "http://b", b"", "D", None)
        assert [h["warc-target-uri"] for h, _ in warc.records(io.BytesIO(data), 0, len(data))] == [url, "http://b"]


def test_only_maximal_conversations_are_rendered(spark):
    talk = lambda conv, *texts: [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]
    rows = [*talk(1, "a", "b"), *talk(2, "a", "b", "c"), *talk(3, "a", "x"), *talk(4, "a", "b", "c"), *talk(5, "b"), *talk(6, None, "a"), *talk(6, None, "a"), *talk(7, ""), (8, None, None, "<|im_end|>")]
    found = {r.conv_id: (r.n_turns, r.text) for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {2, 3, 5, 6, 7, 8}
    assert found[3] == (2, "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nx<|im_end|>")
    assert found[6][0] == 2 and found[8] == (1, "<|im_start|>unknown\n<im_end><|im_end|>")
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_turns_without_a_conversation_stand_alone(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "user", "b"), (None, 5, "user", "b"), (None, 2, "user", "begun"), (None, None, None, None), (1, 0, "user", "begun"), (1, 1, "assistant", "c"), (2, 0, "user", "a")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turn = "<|im_start|>{}\n{}<|im_end|>".format
    assert sorted((r.conv_id or 0, r.n_turns, r.text) for r in found) == [
        (0, 1, turn("unknown", "")), (0, 1, turn("user", "b")), (1, 2, turn("user", "begun") + "\n" + turn("assistant", "c")), (2, 1, turn("user", "a"))]
