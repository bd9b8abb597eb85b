"""Empty tables, checksums and digests against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from diskfleet.llm import fingerprints, sharding, tokens, warc
from diskfleet.session import work_dir


def test_empty_tables_give_no_rows(spark, empty):
    assert fingerprints.within_radius(spark.createDataFrame([], "fingerprint long"), spark.createDataFrame([(1,)], "fingerprint long"), 3).count() == 0
    assert empty.select(fingerprints.simhash("text")).count() == 0
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), work_dir(spark, "no-pages")).count() == 0
    model = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(model):
        pytest.skip("TOKENIZER_DIR doesn't name a folder with the vocabulary")
    assert tokens.token_counts(empty, model).count() == 0


def test_shards_name_the_texts_checksums(docs, rows):
    found = sharding.shard_documents(docs, 3).select("doc_id", "text_crc32").collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found), key=key) == sorted(((i, zlib.crc32((t or "").encode())) for i, t, *_ in rows), key=key)


def test_pages_have_their_payloads_digests(spark):
    pages = {1: "é" * 300, 2: "", 3: None, 4: "<p>x</p>"}
    table = spark.createDataFrame([(i, "http://p", html) for i, html in pages.items()], "page_id long, url string, html string")
    found = warc.archive_pages(table, work_dir(spark, "digests")).select("page_id", F.col("payload_digest")).collect()
    assert dict(map(tuple, found)) == {i: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, html in pages.items()}


def test_long_repetitive_texts_have_fingerprints(spark):
    """12,000 times the same word pair: all votes for a bit are on one side."""
    words = [f"repetition{i}" for i in range(6)]
    made = spark.createDataFrame([(i, n, " ".join([word] * n)) for i, word in enumerate(words) for n in (3000, 12_000, 40_000)],
                                 "word int, n int, text string").select("word", fingerprints.simhash("text").alias("fingerprint")).distinct()
    assert made.count() == len(words)
