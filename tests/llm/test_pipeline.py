"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import corpus_pipeline
from encore.session import materialize
from encore.sources.raw import read_table


def test_each_stage_keeps_whole_documents(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    kept = [set(texts)]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_root), "test-stage")
        rows = docs.collect()
        kept.append({r.doc_id for r in rows})
        assert len(rows) == len(kept[-1]) and kept[-1] <= kept[-2], name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and all(r.text == texts[r.doc_id] for r in rows), name
        if name == "near duplicates":
            assert len({r.text for r in rows}) == len(rows) < len(kept[-2])
    assert kept[-1] == kept[-2] and len(kept[-1]) > len(texts) / 3
    assert all(r.restored and r.n_tokens == len(r.ids) for r in rows)
