"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Few documents are confirmed as toxic, and the others aren't known to be clean.
Non-negative positive-unlabelled learning needs no clean examples. It takes the
loss of calling all unlabelled text clean and subtracts the part that toxic
documents among it, at their prior share, must have caused. That difference can't
be negative in truth, so where a training batch makes it so, the step is undone.

What marks toxic text are the beginnings of its words. For every beginning (4 to 7
bytes, hashed) Spark counts the training documents that have it, toxic ones and
all. From their ratio, a small numpy network sees how many of a document's word
beginnings are how much commoner in toxic text. Training documents are measured
with ratios from the other folds, so the network learns from unseen text too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from diskfleet.llm.stored import small_side, stored
from diskfleet.llm.words import hash_beginnings, slices
from diskfleet.sources.tables import read_table

#: Bytes of the word beginnings that are looked at, and the bits of their hashes.
BEGINNINGS, HASH_BITS = (4, 5, 6, 7), 18
FOLDS = 5
#: Beginnings in fewer toxic documents than this count for nothing. ``SMOOTHING`` documents are added to each ratio.
MIN_TOXIC, SMOOTHING = 3, 10.0
#: How many times commoner in toxic text a beginning must be, in steps.
LEVELS = (2, 4, 8, 16, 32)
#: Most documents that the networks are trained on.
MAX_TOXIC, MAX_UNLABELLED = 4000, 12_000
NETWORKS, HIDDEN, STEPS, RATE = 3, 8, 1500, 0.01
TOXIC_BATCH, UNLABELLED_BATCH = 64, 256
#: Share of toxic documents where the labels can't tell it.
DEFAULT_PRIOR = 0.05
MIN_SCORE = 0.7


def _keys(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word beginnings of some texts, as each one's text and hash."""
    hashes, first = hash_beginnings(part, BEGINNINGS)
    owners = np.tile(np.repeat(np.arange(len(part)), np.diff(first)), len(BEGINNINGS))
    keys = np.unique(owners << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64).ravel())
    return keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1)


def measure(texts: list[str | None], ratios: np.ndarray) -> np.ndarray:
    """Each text's number and share of word beginnings at every level, given log ratios by fold and hash.

    Returns an array (fold, text, measure).
    """
    found = []
    for _, part in slices(texts):
        owners, columns = _keys(part)
        total = np.maximum(np.bincount(owners, minlength=len(part)), 1)
        folds = []
        for fold in ratios:
            own, values = fold[columns], []
            for level in LEVELS:
                count = np.bincount(owners, own > np.log(level), len(part))
                values += [np.log1p(count), 10 * np.sqrt(count / total)]
            folds.append(np.stack(values, axis=1))
        found.append(np.stack(folds))
    return np.concatenate(found, axis=1) if found else np.zeros((len(ratios), 0, 2 * len(LEVELS)))


class Network(NamedTuple):
    into: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.into + self.bias) @ self.out + self.shift[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int) -> Network:
    """Fit a network to measured documents by the non-negative risk estimator, with Adam."""
    draw = np.random.default_rng(seed)
    net = Network(draw.standard_normal((toxic.shape[1], HIDDEN)) * 0.3, np.zeros(HIDDEN), draw.standard_normal(HIDDEN) * 0.3, np.array([-2.0]))
    mean, square = [np.zeros_like(v) for v in net], [np.zeros_like(v) for v in net]
    for step in range(1, STEPS + 1):
        x = np.concatenate([toxic[draw.integers(len(toxic), size=TOXIC_BATCH)], unlabelled[draw.integers(len(unlabelled), size=UNLABELLED_BATCH)]])
        z = net.logits(x)
        score, softplus = _sigmoid(z), np.logaddexp(0, z)
        clean_risk = softplus[TOXIC_BATCH:].mean() - prior * softplus[:TOXIC_BATCH].mean()
        if clean_risk >= 0:  # the gradient of prior * loss(toxic as toxic) + clean_risk
            slope = np.concatenate([np.full(TOXIC_BATCH, -prior / TOXIC_BATCH), score[TOXIC_BATCH:] / UNLABELLED_BATCH])
        else:  # that of -clean_risk
            slope = np.concatenate([prior * score[:TOXIC_BATCH] / TOXIC_BATCH, -score[TOXIC_BATCH:] / UNLABELLED_BATCH])
        hidden = np.tanh(x @ net.into + net.bias)
        back = np.outer(slope, net.out) * (1 - hidden ** 2)
        gradients = (x.T @ back + 1e-4 * net.into, back.sum(axis=0), hidden.T @ slope + 1e-4 * net.out, np.array([slope.sum()]))
        for v, m, s, g in zip(net, mean, square, gradients):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


class Model(NamedTuple):
    """Log ratios by hash, what standardises the measures, and the networks. Without networks every text scores the prior."""

    ratios: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    networks: list[Network]
    prior: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not self.networks:
            return np.full(len(texts), self.prior)
        x = (measure(texts, self.ratios[None])[0] - self.center) / self.spread
        return np.mean([_sigmoid(net.logits(x)) for net in self.networks], axis=0)


def _count_beginnings(docs: DataFrame, folds: int) -> np.ndarray:
    """Number of documents (fold, hash) with each word beginning; the last place has the number of all documents.

    Tasks add up their documents first, so a task shuffles at most one row per fold and hash.
    """
    width = (1 << HASH_BITS) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(folds * width, np.int64)
        for batch in batches:
            for at, part in slices(batch["text"].tolist()):
                begin = batch["place"].to_numpy(np.int64)[at:at + len(part)] % folds * width
                owners, columns = _keys(part)
                np.add.at(sums, begin[owners] + columns, 1)
                np.add.at(sums, begin + width - 1, 1)
        found = np.flatnonzero(sums)
        yield pd.DataFrame({"at": found, "count": sums[found]})

    rows = docs.select("text", "place").mapInPandas(count, "at int, count long").groupBy("at").agg(F.sum("count").alias("count")).toPandas()
    sums = np.zeros(folds * width)
    sums[rows["at"].to_numpy(int)] = rows["count"]
    return sums.reshape(folds, width)


def _log_ratios(toxic: np.ndarray, every: np.ndarray) -> np.ndarray:
    """How much commoner (natural logarithm) each beginning is in toxic documents than in all."""
    toxic_docs, docs = max(toxic[-1], 1), max(every[-1], 1)
    ratios = np.log((toxic[:-1] + SMOOTHING * toxic_docs / docs) / toxic_docs) - np.log((every[:-1] + SMOOTHING) / docs)
    return np.where(toxic[:-1] >= MIN_TOXIC, ratios, 0)


def learn(docs: DataFrame, toxic: DataFrame, prior: float) -> Model:
    """Learn from the texts of ``toxic`` documents and from those of all ``docs``, of which ``prior`` are toxic.

    Counts cover all rows. The networks see at most 4000 toxic documents and
    12,000 of all, chosen by the hashes of their texts.
    """
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("place")
    docs, toxic = (rows.where("text IS NOT NULL").select("text", place) for rows in (docs, toxic))
    toxic = stored(toxic, "toxic-texts")
    marked = _count_beginnings(toxic, FOLDS)
    every = _count_beginnings(docs, 1)[0]
    total = marked.sum(axis=0)
    if not total[-1] or not every[-1]:
        return Model(np.zeros(1), np.zeros(1), np.ones(1), [], prior)
    others = np.stack([_log_ratios(total - own, every) for own in marked])

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            folds = batch["place"].to_numpy(np.int64) % FOLDS
            yield pd.DataFrame({"place": batch["place"], "values": list(measure(batch["text"].tolist(), others)[folds, np.arange(len(batch))])})

    def chosen(rows: DataFrame, most: int, count: float) -> np.ndarray:
        """About as many as wanted by a hash, then exactly the first by another."""
        drawn = rows.where(F.pmod(F.xxhash64("place"), F.lit(1 << 40)) <= int(min(1.0, 1.2 * most / count) * (1 << 40)))
        found = drawn.mapInPandas(measured, "place long, values array<double>").orderBy("place").limit(most).collect()
        return np.array([row["values"] for row in found]).reshape(-1, 2 * len(LEVELS))

    some_toxic, some = chosen(toxic, MAX_TOXIC, total[-1]), chosen(docs, MAX_UNLABELLED, every[-1])
    center, spread = some.mean(axis=0), some.std(axis=0) + 1e-6
    networks = [train((some_toxic - center) / spread, (some - center) / spread, prior, seed) for seed in range(NETWORKS)]
    return Model(_log_ratios(total, every), center, spread, networks, prior)


def toxicity(text: str, model: Model) -> Column:
    """Score from 0 to 1 of a text column; a null text counts as an empty one."""
    @F.pandas_udf(T.DoubleType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype="float64")

    return of(text)


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a model learned from two thirds of them.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); an id that is marked both ways
    counts as toxic. Marks of 0 only serve to tell the share of toxic documents.
    Documents are held out by the checksum of their ids; a null id is never held
    out and has no label. Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.7 on). A null text scores as an empty one.
    If no document is marked as toxic, all score the prior.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & ~_held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = stored(marks.where("toxic IS NOT NULL"), "labels")
    prior = marks.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    learned = docs.where(~_held_out("doc_id"))
    ids = small_side(stored(marks.where("toxic = 1").select(F.col("doc_id").alias("_id")), "toxic-ids"))
    toxic = learned.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"))
    model = learn(learned, toxic, min(0.5, prior or DEFAULT_PRIOR))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
