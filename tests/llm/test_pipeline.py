"""All stages of the corpus pipeline, one after another."""

import hashlib
import os

import pytest

import corpus_pipeline
from candleforge.llm.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_come_out_whole_and_once_per_class(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert len(texts) / 3 < len(kept) < len(texts)
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)
    assert len({texts[k] for k in kept if texts[k].strip()}) == sum(1 for k in kept if texts[k].strip())
