"""The corpus pipeline: every stage keeps its columns, and its decisions take effect."""

from __future__ import annotations

import zlib
from collections import defaultdict

import corpus_pipeline
from crashlens.session import materialize
from tests.llm.conftest import prose


def test_stages_on_odd_rows(spark, odd_docs, small_dir):
    docs, kept = odd_docs, []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, small_dir))
        kept.append(docs.count())
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == before.columns
    assert kept[0] < odd_docs.count() and kept[1] < kept[0] and kept[-1] > 0


def test_copied_rows_leave_one_whole_document(spark, small_dir):
    # Made-up prose, over 200 bytes each: a repeated row and a copy without doc_id.
    texts = [prose(seed, "en", 80) for seed in (1, 2)]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1])],
                                 "doc_id long, text string")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeated_passages):
        docs = materialize(stage(spark, docs, small_dir))
    assert sorted(map(tuple, docs.collect())) == [(1, texts[0]), (2, texts[1])]


def test_run_packs_the_documents_of_a_folder(spark, small_dir):
    sequences = defaultdict(list)
    for piece in corpus_pipeline.run(spark, small_dir).collect():
        assert len(piece.ids) == 4 * piece.length and zlib.crc32(piece.ids) == piece.ids_crc32
        sequences[piece.sequence_id].append((piece.offset, bytes(piece.ids)))
    assert sequences
    for parts in sequences.values():
        parts.sort()
        assert all(4 * offset == sum(len(ids) for _, ids in parts[:i]) for i, (offset, _) in enumerate(parts))
