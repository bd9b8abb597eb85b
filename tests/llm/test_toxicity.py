"""Toxicity by held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from diskfleet.llm import toxicity
from diskfleet.llm.words import hash_beginnings, hash_words

DOCS = "doc_id long, text string, score string, toxic string"


def made_up(number, seed=1):
    """Made-up texts: every tenth is toxic and has a few words that begin with "vile" or "nasty"."""
    draw, rows = random.Random(seed), []
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 9)))
    for i in range(number):
        words = [word() for _ in range(draw.randint(20, 200))]
        if i % 10 == 0:
            for _ in range(max(2, len(words) // 20)):
                words[draw.randrange(len(words))] = draw.choice(("Vile", "nasty")) + word()
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(3000)
    odd = [(9000, None, "x", "y"), (9001, "", "x", "y"), (None, "vileabc nastyabc", "x", "y"), (9003, " \n", "x", "y"), (10, rows[10][1], "x", "y")]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in rows] + odd, DOCS)
    # A third of the documents have labels, some of them twice or null; labels of held-out documents are wrong.
    held = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    marks = [(i, 1 - toxic if held(i) else toxic) for i, _, toxic in rows if i % 3 == 0]
    labels = spark.createDataFrame(marks + marks[:20] + [(None, 1), (9000, 0), (5, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: toxic for i, _, toxic in rows}
    held_out = [r for r in found if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (r.doc_id is not None and held(r.doc_id)) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    caught = [r.predicted for r in held_out if truth[r.doc_id]]
    assert np.mean(caught) >= 0.9 and np.mean([r.predicted for r in held_out if not truth[r.doc_id]]) <= 0.01
    assert {r.predicted for r in found if r.doc_id in (9000, 9001, 9003)} == {0}


def test_without_toxic_labels_all_score_alike(spark):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in made_up(20)], DOCS)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {toxicity.DEFAULT_PRIOR}
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_risk_stays_sound_when_toxic_text_is_all_there_is():
    """Where unlabelled text looks like toxic text, scores approach the prior and don't run away."""
    same = np.random.default_rng(0).standard_normal((400, 4))
    net = toxicity.train(same, same, 0.2, 0)
    assert 0.05 < toxicity._sigmoid(net.logits(same)).mean() < 0.4


def test_hashes_do_not_depend_on_pieces():
    texts = [b"One two  three", b"", b"x" * 700_000 + b" tail", b"aa bb " * 100_000, b"\n\t "]
    whole = hash_words(texts)
    assert np.diff(whole.first).tolist() == [3, 0, 2, 200_000, 0]
    assert (whole.hashes[:3] == hash_words([b"one TWO three"]).hashes).all() and whole.hashes[4] == hash_words([b"tail"]).hashes[0]
    assert len(set(whole.hashes[5:].tolist())) == 2
    begun, first = hash_beginnings([b"abcdef abcxyz abc", b"ab"], (3, 6))
    assert first.tolist() == [0, 3, 4] and len(set(begun[0, :3].tolist())) == 1 and begun[0, 3] == begun[1, 3]
    assert (begun[1] == hash_words([b"abcdef abcxyz abc", b"ab"]).hashes).all()
