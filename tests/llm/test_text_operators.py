"""Every text operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from diskfleet.llm import fingerprints, jaccard, language, mixing, packing, quality, scoring, sharding, tokens, warc
from diskfleet.session import work_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
VOCABULARY = os.environ.get("TOKENIZER_DIR", "")


def vocabulary(name: str) -> str:
    path = os.path.join(VOCABULARY, name)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR doesn't name a folder with the vocabulary")
    return path


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    words = lowered(text)
    return set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else ({tuple(words)} if words else set())


def test_shards_hold_equal_bytes_and_gapless_slots(docs, rows):
    found = sharding.shard_documents(docs, 4).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").encode()) + 16) for i, t, *_ in rows)
    places, sizes = defaultdict(list), Counter()
    for r in found:
        places[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r["size"] for r in found)
    assert max(sizes.values()) <= max(largest, sum(sizes.values()) / 4 * 1.05) + 1000


def test_rebalancing_moves_only_what_it_must(spark, docs):
    held = sharding.place_records(docs).groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    first = sharding.rebalance(sharding.first_map(spark, 4), held, 4)
    again = {r.virtual_slot: r.shard for r in sharding.rebalance(first, held, 4).collect()}
    assert again == {r.virtual_slot: r.shard for r in first.collect()}


def test_simhash_counts_weighted_votes(spark, docs, rows):
    terms = docs.select("doc_id", "text", fingerprints._terms(F.col("text")).alias("terms"), fingerprints.simhash("text").alias("made")).collect()
    for r in terms:
        weight = sum(t.weight for t in r.terms)
        want = sum(1 << b for b in range(64) if 2 * sum(t.weight for t in r.terms if t.hash >> b & 1) > weight)
        assert r.made % (1 << 64) == want, r.doc_id


def test_block_tables_find_all_within_radius(spark):
    draw = np.random.default_rng(1)
    made = [int(x) for x in draw.integers(-2**63, 2**63, 60)]
    made += [x ^ (1 << int(a)) ^ (1 << int(b)) for x in made for a, b in draw.integers(0, 63, (3, 2))] + [made[0], None]
    table = spark.createDataFrame([(x,) for x in made], "fingerprint long")
    known = {x for x in made if x is not None}
    want = {(a, b) for a in known for b in known if bin((a ^ b) % (1 << 64)).count("1") <= 3}
    assert {(r.query, r.fingerprint) for r in fingerprints.within_radius(table, table, 3).collect()} == want


def test_token_counts_equal_the_library(docs, rows):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sorted((r.n_bytes, r.n_tokens) for r in tokens.token_counts(docs, path).collect())
    assert got == sorted((len((t or "").encode()), len(model.encode(t or ""))) for _, t, *_ in rows)


def test_chunk_maps_compose_at_any_cut():
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model, machine = sentencepiece.SentencePieceProcessor(model_file=path), tokens.Transducer(tokens.Vocabulary(path))
    for text in ("the  cat's\n hat", "a" * 40, "   ", "日本語 and 1234", "<s> thethethe"):
        for chunk in (1, 2, 3, 7, 100):
            assert tokens.count_tokens(machine, text, chunk) == len(model.encode(text)), (text, chunk)


def test_quality_counts_and_verdicts(docs, rows):
    def count(text):
        words = WORD.findall(text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i:i + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    found = quality.quality_report(docs).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *count(t)) for i, t, *_ in rows), key=key)
    assert all(not r.kept for r in found if r.base_failed) and all(r.kept for r in found if r.doc_id is not None and r.doc_id < 40)


def judged(spark, made):
    """Share of kept documents by source and kind; ``made`` has source, kind, number and share of symbols of documents of 2000 letters."""
    rows = [("aa", source, kind, (400, 2000, round(2000 * share) + i % 3, 40, 0, 0))
            for source, kind, n, share in made for i in range(n)]
    counted = spark.createDataFrame(rows, "lang string, source string, kind string, counts struct<" + ",".join(
        f"{name}:bigint" for name in quality._COUNTS) + ">")
    found = quality.judge(counted, quality.learn_thresholds(counted)).groupBy("source", "kind").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    return {(r.source, r.kind): r.kept for r in found.collect()}


def test_junk_does_not_widen_its_own_range(spark):
    clean = [(f"s{i}", "good", 400, 0.001) for i in range(6)]
    for junk in (60, 120, 240):  # of 300 documents
        kept = judged(spark, [*clean, ("dirty", "good", 300 - junk, 0.001), ("dirty", "junk", junk, 0.35)])
        assert kept.pop(("dirty", "junk")) == 0 and set(kept.values()) == {1}, junk


def test_ranges_follow_each_source(spark):
    kept = judged(spark, [("plain", "few", 400, 0.0), ("plain", "some", 20, 0.022), ("code", "some", 400, 0.022)])
    assert kept == {("plain", "few"): 1, ("plain", "some"): 0, ("code", "some"): 1}


def test_archives_return_every_page(spark):
    pages = [(3, "http://a/ü\r\nX: 1", "same"), (1, "http://b", "same"), (2, None, None), (4, "http://c", ""), (5, "http://d", "é" * 90_000), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "warc-test")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(table, folder).collect()}
    assert found == {3: (4, "revisit", 1), 1: (4, "response", None), 2: (0, "response", None), 4: (0, "revisit", 2),
                     5: (180_000, "response", None), None: (4, "revisit", 1)}
    read = spark.read.format("warc").load(folder).where("record_type = 'response' AND target_uri = 'http://d'").collect()
    assert [bytes(r.payload).decode() for r in read] == ["é" * 90_000]


def test_mixture_meets_targets(docs, rows):
    # Without the one document that is longer than most sources' targets.
    docs, rows = docs.where("doc_id IS NULL OR doc_id <> 308"), [r for r in rows if r[0] != 308]
    found = mixing.mixing_plan(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len(WORD.findall(t or ""))) for i, t, *_ in rows)
    assert all(r.taken <= 3 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r.target] += r.taken
    assert sum(taken.values()) == pytest.approx(sum(r["size"] for r in found), rel=0.02)
    assert mixing.find_targets({"b": 10, "a": 100, None: 10}) == pytest.approx({"a": 75, "b": 30, None: 15})
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in found)


def test_splitting_tree_keeps_quotas():
    quotas = np.array([1000, 7, 0, 333])
    shares = mixing.split_blocks(quotas, 7, np.random.default_rng(0))
    assert (shares.sum(axis=0) == quotas).all() and np.ptp(shares.sum(axis=1)) <= 2


def test_languages_are_told_apart(docs):
    found = language.identify_languages(docs).collect()
    held = [r for r in found if r.held_out and r.doc_id < 200]
    assert held and sum(r.lang_pred == ("aa" if r.doc_id < 100 else "bb") for r in held) >= 0.9 * len(held)
    assert {r.lang_pred for r in found if r.doc_id in (302, 303, 304, 307)} == {"und"}


def test_unlabelled_documents_with_letters_stay(docs, rows):
    kept = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, t, *_ in rows if re.search(r"[^\W\d_]", t or ""))


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    root = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                root = [root[b] if r == root[a] else r for r in root]
    groups = defaultdict(list)
    for r, (i, _) in zip(root, sets):
        groups[r].append(i)
    low = lambda ids: min((i for i in ids if i is not None), default=None)
    want = Counter((i, len(x), low(groups[r])) for r, (i, x) in zip(root, sets))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()) == want
    kept = jaccard.keep_one(docs)
    wordless = sum(not x for _, x in sets)
    assert kept.columns == docs.columns and kept.count() == len({r for r, (_, x) in zip(root, sets) if x}) + wordless


def test_packed_ids_are_the_documents(docs, rows):
    from tokenizers import Tokenizer
    import zlib

    path = vocabulary("byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    want = Counter()
    for i, text, *_ in rows:
        want[i] += len(coder.encode(text or "", add_special_tokens=False).ids) + 1
    found, texts, sequences = Counter(), {i: t for i, t, *_ in rows}, defaultdict(list)
    for r in packing.pack(docs, path).collect():
        found[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (310, 311):
            ids = np.array(coder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert found == want
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and (ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0)


def test_scores_have_the_exact_base_and_proper_probabilities(docs, rows):
    training = F.coalesce(F.col("doc_id") % 5 != 2, F.lit(True))
    counts = Counter()
    for i, text, *_ in rows:
        if i is None or i % 5 != 2:
            counts.update([*lowered(text), None])
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
    found = scoring.score_documents(docs, training).collect()
    want = sorted((len(lowered(t)) + 1, sum(counts[w] > 0 for w in [*lowered(t), None]), round(base([*lowered(t), None]), 4)) for _, t, *_ in rows)
    assert [x[:2] for x in sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found)] == [x[:2] for x in want]
    assert sum(r.base_score for r in found) == pytest.approx(sum(x[2] for x in want), rel=1e-6)
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert np.allclose((10 ** scoring.train(np.eye(scoring.CLASSES))).sum(axis=1), 1)


def test_words_of_one_ending_have_their_own_neighbours(spark):
    # Made-up words: 300 common ones, and 40 rarer ones that end alike but are followed by "left" or "right" in turn.
    texts = [" ".join(f"f{i}" for i in range(300))] * 60 + [f"k{i}qq {('left', 'right')[i % 2]}" for i in range(40)] * 30
    # As in real text, the two also differ after common words.
    texts += [f"f{i} {('left', 'right')[i % 2]}" for i in range(100)] * 20
    asked = [f"k{i}qq {side}" for i in range(4) for side in ("left", "right")]
    docs = spark.createDataFrame([(-1, t) for t in texts] + list(enumerate(asked)), "doc_id long, text string")
    found = {asked[r.doc_id]: r.score for r in scoring.score_documents(docs, F.col("doc_id") < 0).collect() if r.doc_id >= 0}
    for i in range(4):
        right, wrong = ("left", "right")[i % 2], ("right", "left")[i % 2]
        assert found[f"k{i}qq {right}"] > found[f"k{i}qq {wrong}"] + 0.5, i


def test_word_probabilities_add_up(docs):
    counted = scoring.count_words(docs)
    known = scoring.gather_counts(counted, docs.count())
    model, rows = scoring.learn_model(docs, known), np.arange(len(known.masses))
    for before in (0, known.own // 2, known.own + 3, len(rows) - 1):
        same = np.full(len(rows), before)
        scores = model.log10(same, known.row_classes[same], rows, known.row_classes)
        assert (10 ** scores.astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_empty_tables(empty):
    assert sharding.shard_documents(empty).count() == 0
    assert quality.keep_good(empty).count() == 0 and quality.quality_report(empty).count() == 0
    assert mixing.mix(empty).count() == 0 and mixing.mixing_plan(empty).count() == 0
    assert language.identify_languages(empty).count() == 0
    assert jaccard.keep_one(empty).count() == 0
    assert scoring.score_documents(empty, F.lit(True)).count() == 0
    assert packing.pack(empty, vocabulary("byte_bpe_50k.json")).count() == 0
