"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in segments, once forwards and once
backwards, and gives every position a probability for each language. A
document's probabilities are the means over all its positions. It is trained in
numpy by backpropagation through time on short excerpts of labelled documents.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from diskfleet.llm.words import slices
from diskfleet.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 8
SEGMENT = 64
#: Training excerpts for each language, and their length in characters.
EXCERPTS, EXCERPT_CHARS = 400, 400
STEPS, BATCH, RATE = 250, 128, 0.02
#: Segments that are read side by side.
LANES = 4096
#: A document whose language is less certain than this counts as having none.
MIN_SCORE = 0.5
_LETTER = re.compile(r"[^\W\d_]")


class Direction(NamedTuple):
    """One reading direction: what bytes and the last state add to the gates, and what a state adds to the labels."""

    byte: np.ndarray
    state: np.ndarray
    label: np.ndarray


class Network(NamedTuple):
    languages: list[str]
    forwards: Direction
    backwards: Direction
    bias: np.ndarray


def _step(way: Direction, codes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state of every lane, with the gates (update, reset), the candidate and its recurrent part.

    Piecewise linear gates and softsign candidates need no exponentials. Lanes
    are columns, so every gate's values lie together.
    """
    n = len(h)
    x, u = way.byte.take(codes, axis=1), way.state @ h
    gates = x[:2 * n] + u[:2 * n]
    gates *= 0.25
    gates += 0.5
    np.clip(gates, 0, 1, out=gates)
    new = gates[n:] * u[2 * n:]
    new += x[2 * n:]
    new /= 1 + np.abs(new)
    after = h - new
    after *= gates[:n]
    after += new
    return after, gates, new, u[2 * n:]


def label_positions(net: Network, codes: np.ndarray) -> np.ndarray:
    """Probabilities (position, language, lane) for bytes (position, lane)."""
    codes = codes.astype(np.intp)
    scores = np.repeat(np.repeat(net.bias[None, :, None], len(codes), axis=0), codes.shape[1], axis=2)
    for way, order in ((net.forwards, range(len(codes))), (net.backwards, range(len(codes) - 1, -1, -1))):
        h = np.zeros((way.state.shape[1], codes.shape[1]), np.float32)
        for t in order:
            h = _step(way, codes[t], h)[0]
            scores[t] += way.label @ h
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(net: Network, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, in the order of the parameters."""
    error = label_positions(net, codes)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= codes.size
    found = []
    for way, order in ((net.forwards, range(len(codes))), (net.backwards, range(len(codes) - 1, -1, -1))):
        n = way.state.shape[1]
        h, kept = np.zeros((n, codes.shape[1]), np.float32), []
        for t in order:
            after = _step(way, codes[t], h)
            kept.append((t, h, *after))
            h = after[0]
        byte, state, label = map(np.zeros_like, way)
        back = np.zeros_like(h)
        for t, before, after, gates, new, recurrent in reversed(kept):
            label += error[t] @ after.T
            back = back + way.label.T @ error[t]
            update, reset = gates[:n], gates[n:]
            into_new = back * (1 - update) * (1 - np.abs(new)) ** 2
            into_gates = np.concatenate([back * (before - new), into_new * recurrent]) * (0.25 * ((gates > 0) & (gates < 1)))
            byte += np.concatenate([into_gates, into_new]) @ np.eye(256, dtype=np.float32)[codes[t]]
            into_state = np.concatenate([into_gates, into_new * reset])
            state += into_state @ before.T
            back = back * update + way.state.T @ into_state
        found += [byte, state, label]
    return [*found, error.sum(axis=(0, 2))]


def train(excerpts: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Fit a network to excerpts with their languages, by Adam over random segments."""
    random, languages = np.random.default_rng(seed), sorted(set(labels))
    draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    way = lambda: [draw(3 * HIDDEN, 256), draw(3 * HIDDEN, HIDDEN), draw(len(languages), HIDDEN)]
    values = [*way(), *way(), np.zeros(len(languages), np.float32)]
    build = lambda: Network(languages, Direction(*values[:3]), Direction(*values[3:6]), values[6])
    data = [np.frombuffer(x.ljust(SEGMENT), np.uint8) for x in excerpts]
    of = [np.flatnonzero(np.array(labels) == name) for name in languages]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1 if len(languages) > 1 else 1):
        label = random.integers(len(languages), size=BATCH)
        chosen = [data[random.choice(of[k])] for k in label]
        codes = np.stack([x[(a := random.integers(len(x) - SEGMENT + 1)):a + SEGMENT] for x in chosen], axis=1)
        rate = RATE * min(1.0, 2 - 2 * step / (STEPS + 1))
        for v, m, s, g in zip(values, mean, square, _gradients(build(), codes, label)):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return build()


def pool_documents(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over all positions of each text (not empty)."""
    sizes = np.array([len(t) for t in texts])
    lanes = -(-sizes // SEGMENT)
    first = np.concatenate([[0], np.cumsum(lanes)])
    codes = np.frombuffer(b"".join(t.ljust(n * SEGMENT) for t, n in zip(texts, lanes)), np.uint8).reshape(-1, SEGMENT)
    inside = np.full(len(codes), SEGMENT)
    inside[first[1:] - 1] = sizes - (lanes - 1) * SEGMENT
    sums = np.empty((len(codes), len(net.languages)))
    for a in range(0, len(codes), LANES):
        found = label_positions(net, np.ascontiguousarray(codes[a:a + LANES].T))
        found *= (np.arange(SEGMENT)[:, None] < inside[a:a + LANES])[:, None]
        sums[a:a + LANES] = found.sum(axis=0).T
    return np.add.reduceat(sums, first[:-1]) / sizes[:, None]


def predict(net: Network, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text; ``und`` and 0 for a null text or one without letters."""
    names, scores = [], []
    for at, part in slices(texts):
        lettered = [i for i in range(len(part)) if part[i] and _LETTER.search(texts[at + i])]
        own_names, own_scores = [UNKNOWN] * len(part), [0.0] * len(part)
        if lettered and net.languages:
            pooled = pool_documents(net, [part[i] for i in lettered])
            for i, row in zip(lettered, pooled):
                own_names[i], own_scores[i] = net.languages[int(row.argmax())], min(1.0, float(row.max()))
        names += own_names
        scores += own_scores
    return names, scores


def learn(labelled: DataFrame) -> Network:
    """Train on documents with ``text`` and ``lang``: at most 400 excerpts per language, spread over all documents.

    Rows without a text or language are left out.
    """
    place = F.abs(F.xxhash64("text"))
    start = (1 + place % F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int")
    rows = (labelled.where("lang IS NOT NULL AND length(trim(text)) > 0")
            .select("lang", place.alias("place"), F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"))
            .groupBy("lang", (F.col("place") % EXCERPTS).alias("bucket")).agg(F.min_by("excerpt", "place").alias("excerpt"))
            .orderBy("lang", "bucket").collect())
    return train([r.excerpt.encode("utf-8", "surrogatepass") for r in rows], [r.lang for r in rows])


def language(text: str, net: Network) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    @F.pandas_udf(T.StructType().add("lang_pred", "string").add("score", "double"))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang_pred", "score"), predict(net, texts.tolist()))))

    return of(text)


@F.pandas_udf(T.BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text has a letter of any script; a null text has none."""
    return pd.Series([isinstance(text, str) and _LETTER.search(text) is not None for text in texts], dtype=bool)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, columns unchanged.

    Languages are learned from the rows that have a ``lang``. Texts without
    letters and those that fit no learned language well are dropped. If no row
    with a text has a ``lang``, there is nothing to recognise, and every text with
    letters stays.
    """
    net = learn(docs)
    if not net.languages:
        return docs.where(has_letters("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), language("text", net).alias("found"))
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_SCORE)).select("row.*")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every row: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    Trains on the three quarters of the documents that aren't held out (by the
    checksum of their ids). A null id counts as not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    net = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", net).alias("found")).select(
        "doc_id", "held_out", "found.*")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of all documents."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
