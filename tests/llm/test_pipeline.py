"""The corpus pipeline from end to end. All rows are made up for the test."""

import os

import pytest
import sentencepiece

import corpus_pipeline
from ledgerlens.llm.jobs import model_bytes


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, documents, prose, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    item = prose(9000, 40, 40)
    rows = [(i, prose(i, 120) + (" vile" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(300, rows[1][1]), (301, rows[2][1] + " more"), (302, f"{prose(302)} {item} {prose(303)}")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    copies = [{1, 300}, {2, 301}]
    assert all(len(pair & set(found)) == 1 for pair in copies)
    assert set(found) - {1, 2, 300, 301} == {i for i in range(3, 200) if i % 4}
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    assert found[3].token_ids == library.encode(rows[3][1]) and found[3].n_tokens == len(found[3].token_ids)
