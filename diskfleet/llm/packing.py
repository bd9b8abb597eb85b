"""Packing documents into training sequences in the order of a space-filling curve.

Every document's hashed word vector is projected to three dimensions, and its
place there to a key on a Hilbert curve. Tasks take ranges of the curve, sort
them, and fill sequences with the tokens of one document after the other, so
that neighbours in a sequence use similar words. Documents are cut wherever a
sequence is full.

Copies of a document lie side by side on the curve. They wait until a number of
sequences has been filled since the last one, so that no sequence repeats a
document.

Only the last sequences of a task could need padding. They are cut to lengths
that are powers of two, which need none.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from diskfleet.llm.words import hash_words, slices
from diskfleet.sources.tables import read_table

SEQUENCE = 2048
END = 1
#: Sequences between two copies of a document, and tokens of copies that a task lets wait for them.
COPY_GAP, MAX_WAITING = 16, 1 << 20
CURVE_BITS = 10
#: Curve keys drawn, per task, to find ranges of about equal size.
SAMPLED_KEYS = 100
#: Encoded words that a task remembers.
MAX_WORDS = 100_000
#: The fast encoder's split pattern can't take so much white space in a row.
LONG_SPACE = 100_000
#: How a byte-level vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)
_SPACED = re.compile(r"\s \S|\S \s|\s\s\s|^\s|\s$")


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Positions along a Hilbert curve of points with whole coordinates below ``2**bits`` (one row per dimension)."""
    x = points.astype(np.int64).copy()
    top = 1 << (bits - 1)
    step = top
    while step > 1:  # undo the rotations of every level
        low = step - 1
        for i in range(len(x)):
            flip = (x[i] & step) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    step = top
    while step > 1:
        turn ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit) & 1
    return key


def _curve_keys(texts: list[str | None]) -> np.ndarray:
    """Keys of texts: the mean over a text's words of three values that each word's hash gives."""
    keys = []
    for _, part in slices(texts):
        words = hash_words(part)
        counts = np.maximum(np.diff(words.first), 1)
        place = []
        for shift in (0, 21, 42):
            values = ((words.hashes >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.float64) / 0xFFFF - 0.5
            sums = np.concatenate([[0.0], np.cumsum(values)])[words.first]
            place.append(np.diff(sums) / counts)
        spread = np.clip((np.array(place) * 4 + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        keys.append(hilbert_keys(spread.astype(np.int64)))
    return np.concatenate(keys) if keys else np.zeros(0, np.int64)


def _keys_with_ids(texts: pd.Series, ids: pd.Series) -> pd.Series:
    return pd.Series(_curve_keys(texts.tolist()) << 32 | (ids.to_numpy(np.int64) & 0xFFFFFFFF))


def curve_key(text: str | Column, id_hash: str | Column) -> Column:
    """A text's key on the curve, followed by 32 bits of its id's hash to tell equal texts apart."""
    # Made anew for each use: once used, a function object is tied to the session and can't be sent to tasks.
    return F.pandas_udf(_keys_with_ids, T.LongType())(text, id_hash)


class ByteEncoder:
    """Token ids by a byte-level BPE vocabulary in a tokenizers file, remembering frequent words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Bytes that print stand for themselves in the file, the others for characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.words: dict[str, bytes] = {}
        self.path = path

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. A space between two characters that aren't spaces always begins a token, so words encode alone."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, "<u4")
        if self.special.search(text) or _SPACED.search(text):
            return np.array(self.coder.encode(text, allowed_special="all"), "<u4")
        encode, known = self.coder.encode_ordinary, self.words
        first, *rest = text.split(" ")
        out = [array("I", encode(first)).tobytes()]
        if len(known) > MAX_WORDS:
            known.clear()
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", encode(" " + word)).tobytes()
            out.append(ids)
        return np.frombuffer(b"".join(out), np.uint32)


class Packer:
    """Fills sequences of one task with documents in the order they come."""

    def __init__(self, first_sequence: int, length: int = SEQUENCE):
        self.sequence, self.length, self.filled = first_sequence, length, 0
        self.open: list[tuple[int | None, int, np.ndarray, int]] = []
        self.pieces: list[tuple] = []
        self.placed: dict[int, int] = {}
        self.waiting: deque[tuple[int | None, np.ndarray]] = deque()
        self.waiting_tokens = 0

    def _close(self, length: int) -> None:
        """Write out the first ``length`` tokens that are held, as one sequence."""
        offset, held = 0, []
        for doc, start, ids, total in self.open:
            own = ids[:length - offset]
            if len(own):
                self.pieces.append((doc, start, len(own), zlib.crc32(own.tobytes()), total, self.sequence, offset))
            if len(own) < len(ids):
                held.append((doc, start + len(own), ids[len(own):], total))
            offset += len(own)
        self.open, self.filled, self.sequence = held, self.filled - length, self.sequence + 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        """Place a document, or let it wait if a copy of it (by id) was placed a short while ago."""
        if self._is_free(doc):
            self._place(doc, ids)
        else:
            self.waiting.append((doc, ids))
            self.waiting_tokens += len(ids)
        # With more copies than sequences to keep them apart, the first ones wait no longer.
        while self.waiting and (self.waiting_tokens > MAX_WAITING or self._is_free(self.waiting[0][0])):
            doc, ids = self.waiting.popleft()
            self.waiting_tokens -= len(ids)
            self._place(doc, ids)

    def _is_free(self, doc: int | None) -> bool:
        return doc is None or self.sequence >= self.placed.get(doc, -1) + COPY_GAP

    def _place(self, doc: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while start < total:
            part = ids[start:start + self.length - self.filled]
            self.open.append((doc, start, part, total))
            start, self.filled = start + len(part), self.filled + len(part)
            if self.filled == self.length:
                self._close(self.length)
        if doc is not None:
            self.placed.pop(doc, None)
            self.placed[doc] = self.sequence
            while self._is_free(oldest := next(iter(self.placed))):
                del self.placed[oldest]

    def finish(self) -> None:
        """Place what still waits, the copies of a document in different sequences, and close the last ones."""
        while self.waiting:
            held, seen = deque(), set()
            for doc, ids in self.waiting:
                if doc in seen:
                    held.append((doc, ids))
                else:
                    if self.placed.get(doc) == self.sequence:
                        self._close_all()
                    seen.add(doc)
                    self._place(doc, ids)
            self.waiting = held
        self._close_all()

    def _close_all(self) -> None:
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))

    def take(self) -> pd.DataFrame:
        taken, self.pieces = self.pieces, []
        return pd.DataFrame(taken, columns=[f.name for f in PIECES]).astype({"doc_id": "Int64"})


PIECES = T.StructType([T.StructField(name, T.LongType()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def _ranges(docs: DataFrame, key: Column, tasks: int) -> list[int]:
    """Bounds that cut the curve into ranges of about equal size, from a sample of the documents' keys.

    The bounds only decide which task packs a document.
    """
    rows = docs.count()
    if not rows:
        return []
    drawn = docs.sample(min(1.0, tasks * SAMPLED_KEYS / rows), 1).select(key.alias("key"))
    ranks = [i / tasks for i in range(1, tasks)]
    return (drawn.agg(F.percentile_approx("key", ranks, 10 * tasks)).first()[0] or []) if ranks else []


def pack(docs: DataFrame, tokenizer_file: str, tasks: int | None = None) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences of at most 2048 tokens.

    A document's tokens are those of its text (none for a null one) and an end
    token. Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Rows that repeat a ``doc_id`` lie in different sequences, unless there are more
    of them than a task can keep apart. ``tasks`` is by default the session's
    number of shuffle partitions.
    """
    tasks = tasks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    key = curve_key("text", F.xxhash64("doc_id"))
    bounds = F.array(*map(F.lit, _ranges(docs, key, tasks))).cast("array<bigint>")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = ByteEncoder(tokenizer_file), Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) if isinstance(text, str) and text else np.zeros(0, "<u4")
                packer.add(None if pd.isna(doc) else int(doc), np.append(ids, np.array([END], "<u4")))
            yield packer.take()
        packer.finish()
        yield packer.take()

    keyed = docs.withColumn("key", key)
    part = F.size(F.filter(bounds, lambda bound: bound < F.col("key")))
    return (keyed.repartitionById(tasks, part.cast("int")).sortWithinPartitions("key").drop("key")
            .mapInPandas(fill, PIECES))


def pack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed with the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return pack(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
