"""Tasks run where the package is not installed, on any text."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from diskfleet.llm import packing, tokens

LOAD = "import pickle, sys; make, path, text = pickle.load(sys.stdin.buffer); print(make(path, text))"


def vocabulary(name: str) -> str:
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR doesn't name a folder with the vocabulary")
    return path


@pytest.mark.parametrize("name, make, count", [
    ("piece_bpe_32k.model", lambda path, text: tokens.count_tokens(tokens._kept_machine(path), text), 2),
    ("byte_bpe_50k.json", lambda path, text: len(packing.ByteEncoder(path).encode(text)), 2)])
def test_encoders_travel_with_their_tasks(name, make, count, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    task = cloudpickle.dumps((make, vocabulary(name), "the end"))
    blocked = "import sys; sys.modules['diskfleet'] = None; "
    done = subprocess.run([sys.executable, "-c", blocked + LOAD], input=task, capture_output=True, cwd=tmp_path, timeout=120)
    assert done.stdout.decode().split() == [str(count)], done.stderr.decode()[-2000:]


def test_long_white_space_has_the_librarys_ids():
    from tokenizers import Tokenizer
    path = vocabulary("byte_bpe_50k.json")
    encoder, library = packing.ByteEncoder(path), Tokenizer.from_file(path)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x  y" + " " * (packing.LONG_SPACE - 1) + "z"):
        assert (encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids)).all()


def test_large_payloads_are_read_in_linear_time_and_rejected_ones_not_at_all(spark, monkeypatch):
    import time

    from pyspark.sql.datasource import EqualTo

    from diskfleet.llm import warc
    from diskfleet.session import work_dir
    folder, noise = work_dir(spark, "warc"), np.random.default_rng(1).integers(32, 127, 60_000_000, np.uint8).tobytes().decode()
    pages = spark.createDataFrame([(1, "http://large", noise), (2, "http://small", "x"), (3, "http://again", "x")], "page_id long, url string, html string")
    warc.archive_pages(pages, folder).collect()
    read = []
    content = warc.Record.content
    monkeypatch.setattr(warc.Record, "content", lambda record: read.append(record.headers["warc-target-uri"]) or content(record))

    def payloads(*filters):
        reader = warc.WarcReader({"path": folder})
        assert not list(reader.pushFilters(list(filters)))
        began = time.time()
        return [row[-1] for part in reader.partitions() for row in reader.read(part)], time.time() - began
    found, took = payloads(EqualTo(("target_uri",), "http://large"))
    assert [bytes(p).decode() == noise for p in found] == [True] and took < 20
    read.clear()
    assert payloads(EqualTo(("record_type",), "revisit"))[0] == [None] and read == ["http://again"]


def test_stored_slot_maps_are_edited_not_replaced(spark, docs):
    from pyspark.sql import functions as F

    from diskfleet.llm import sharding
    from diskfleet.session import work_dir
    root = work_dir(spark, "slot-maps")
    place = lambda found: {(r.doc_id, r.text_crc32, r.virtual_slot): r.shard for r in found.collect()}
    first = sharding.shard_documents(docs, 4)
    held = sharding.place_records(docs).groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    sharding.store_map(sharding.rebalance(sharding.first_map(spark, 4), held, 4), root)
    kept = sharding.load_map(spark, root)
    assert place(sharding.shard_documents(docs, 4, kept)) == place(first)
    grown = sharding.rebalance(kept, held, 5)
    sharding.store_map(grown, root)
    before, after = place(first), place(sharding.shard_documents(docs, 5, sharding.load_map(spark, root)))
    moved = [key for key in before if before[key] != after[key]]
    assert 4 in after.values() and len(moved) < 0.5 * len(before) and sharding.load_map(spark, root, 2).count() == sharding.SLOTS
    closed = sharding.rebalance(sharding.load_map(spark, root), held, 4)
    assert {r.shard for r in closed.select("shard").distinct().collect()} == {0, 1, 2, 3}
