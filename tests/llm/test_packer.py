"""Copies of a document in different sequences, and the whole pipeline on small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from diskfleet.llm import packing
from diskfleet.session import work_dir


def packed(documents, length=64):
    packer = packing.Packer(0, length)
    for doc, size in documents:
        packer.add(doc, np.arange(size, dtype="<u4"))
    packer.finish()
    return packer.take()


def test_copies_lie_in_different_sequences():
    draw = np.random.default_rng(3)
    documents = [(int(doc), int(draw.integers(1, 90))) for doc in range(400) for _ in range(draw.integers(1, 4))]
    pieces = packed(documents)
    assert Counter(pieces.groupby("doc_id")["length"].sum().to_dict()) == Counter(
        {doc: sum(size for other, size in documents if other == doc) for doc, _ in documents})
    starts = pieces[pieces["start"] == 0].groupby("doc_id")["sequence_id"]
    assert (starts.nunique() == starts.size()).all()
    # A document that goes on in the next sequence may not meet its copy there either.
    for _, part in pieces.groupby(["sequence_id", "doc_id"]):
        assert len(part) == 1
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert all(size == 64 or size & (size - 1) == 0 for size in sizes) and (sizes == 64).mean() > 0.9


def test_one_document_for_all_rows(monkeypatch):
    monkeypatch.setattr(packing, "MAX_WAITING", 500)
    pieces = packed([(1, 10)] * 3000 + [(None, 5)] * 50)
    assert pieces["length"].sum() == 30_250


@pytest.fixture
def folder(spark, docs):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")):
        pytest.skip("TOKENIZER_DIR doesn't name a folder with the vocabulary")

    def write(rows):
        path = work_dir(spark, "tables")
        rows.write.parquet(f"{path}/documents.parquet")
        return path
    return write


def test_pipeline_runs_on_small_empty_and_unlabelled_tables(spark, docs, empty, folder):
    found = corpus_pipeline.run(spark, folder(docs)).collect()
    sequences = defaultdict(Counter)
    for r in found:
        sequences[r.sequence_id][r.doc_id] += 1
    assert found and all(n == 1 for own in sequences.values() for doc, n in own.items() if doc is not None)
    kept = {r.doc_id for r in found}
    assert len(kept & set(range(40))) > 30 and len(kept & {*range(200, 212), 300, 301, 310}) == 1 and not kept & {302, 303, 304}
    assert corpus_pipeline.run(spark, folder(empty)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert len({r.doc_id for r in corpus_pipeline.run(spark, folder(unlabelled)).collect()} & set(range(40))) > 30
