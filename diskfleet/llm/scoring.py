"""Language-model scores of documents by a log-bilinear model with word classes.

Every word that occurs often enough has two vectors of its own: one for what
follows it and one for where it stands. Their number grows with the corpus. The
most frequent words are a class each; all others fall into classes by their last
two bytes. A word's probability is that of its class after the word before it,
times its own within its class after the class before it. Both are normalised
exactly, at a cost that grows with the number of words and not its square.

Training is noise-contrastive estimation with the noise's expected counts, so it
weighs every pair of neighbours in the corpus. The vectors of the classes are
fitted first. Given these, each word's vectors are a small problem of their own,
and tasks solve them side by side. Rare words share vectors by class, and among
them a word's probability follows its count, with one share kept for words that
were never seen. So every text has a proper probability.

Word counts cover the whole corpus and stay distributed. Tasks hold the words
with vectors (about 160 bytes each) and the commonest others; the other words of
a document find their counts in a join. Words are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diskfleet.llm.stored import stored
from diskfleet.llm.words import hash_words, slices
from diskfleet.sources.tables import read_table

#: Classes: the end of a text (which also stands before its first word), single words, and groups by last bytes.
SINGLE, GROUPS = 255, 256
CLASSES = 1 + SINGLE + GROUPS
#: Words that occur so often have vectors of their own.
MIN_COUNT = 20
#: Commonest words whose counts every task holds at least (12 bytes each).
HELD_WORDS = 200_000
DIMENSIONS, NOISE, PASSES = 16, 256, 12
#: Steps of a fit, and how strongly it holds vectors near where they start: for classes and for words.
CLASS_FIT, WORD_FIT = (5, 16.0), (12, 4.0)
#: Words whose vectors are fitted together, and neighbours that a task counts at once.
FITTED, COUNTED = 2048, 1 << 22


class Counts(NamedTuple):
    """What tasks know of the training corpus.

    ``rows`` is each word's row among the vectors. After the ``own`` words' rows
    come one for the rare words of each group, and one for the end of a text.
    ``masses`` and ``row_classes`` give the tokens and the class of each row.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    rows: np.ndarray
    own: int
    masses: np.ndarray
    row_classes: np.ndarray
    tokens: int
    distinct: int
    ends: int
    group_sizes: np.ndarray


def _word_groups(last_bytes: np.ndarray) -> np.ndarray:
    return ((last_bytes * 40503) >> 4) % GROUPS


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``word_group`` and ``count`` over all texts, added up within tasks first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in slices(batch["text"].tolist()):
                words = hash_words(part)
                values, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pd.DataFrame({"word": values.view(np.int64), "word_group": _word_groups(words.last_bytes[first]), "count": counts})

    return (docs.select("text").mapInPandas(count, "word long, word_group int, count long")
            .groupBy("word").agg(F.first("word_group").alias("word_group"), F.sum("count").alias("count")))


def gather_counts(counted: DataFrame, ends: int) -> Counts:
    """Totals, group sizes and the commonest words of a table by ``count_words``; ``ends`` is the number of texts."""
    often = counted.where(F.col("count") >= MIN_COUNT)
    top = (often if often.count() >= HELD_WORDS else counted.orderBy(F.desc("count"), "word").limit(HELD_WORDS)).toPandas()
    top = top.sort_values(["count", "word"], ascending=[False, True], ignore_index=True)
    own = max(min(SINGLE, len(top)), int((top["count"] >= MIN_COUNT).sum()))
    groups = counted.groupBy("word_group").agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).toPandas()
    sizes = np.zeros(GROUPS)
    sizes[groups["word_group"].to_numpy(int)] = groups["tokens"] + groups["distinct"]
    np.subtract.at(sizes, top["word_group"].to_numpy(int)[:own], top["count"].to_numpy(float)[:own] + 1)
    classes = 1 + SINGLE + top["word_group"].to_numpy(np.int16)
    classes[:SINGLE] = np.arange(1, len(classes[:SINGLE]) + 1)
    words, counts = top["word"].to_numpy(np.int64), top["count"].to_numpy(np.int64)
    order = np.argsort(words)
    # Rows follow the hashes, so that words fitted together are a random mixture.
    has_own = order < own
    rows = np.where(has_own, np.cumsum(has_own) - 1, own - 1 - SINGLE + classes[order].astype(np.int32)).astype(np.int32)
    return Counts(words[order], counts[order], classes[order], rows, own,
                  np.concatenate([counts[order][has_own], sizes + 1, [ends + 1]]),
                  np.concatenate([classes[order][has_own], np.arange(1 + SINGLE, CLASSES), [0]]).astype(np.int16),
                  int(groups["tokens"].sum()) + ends, int(groups["distinct"].sum()) + (ends > 0), ends, sizes)


class Tokens(NamedTuple):
    """Tokens of consecutive texts: words and then an end. ``count`` is -1 for words that tasks don't hold."""

    word: np.ndarray
    count: np.ndarray
    label: np.ndarray
    before: np.ndarray
    row: np.ndarray
    row_before: np.ndarray
    first: np.ndarray


def _tokens(part: list[bytes], known: Counts) -> Tokens:
    words = hash_words(part)
    hashes, ends = words.hashes.view(np.int64), words.first[1:]
    count, label = np.full(len(hashes), -1), 1 + SINGLE + _word_groups(words.last_bytes)
    row, end = known.own - 1 - SINGLE + label, known.own + GROUPS
    if len(known.words):
        at = np.minimum(np.searchsorted(known.words, hashes), len(known.words) - 1)
        held = known.words[at] == hashes
        count[held], label[held], row[held] = known.counts[at[held]], known.classes[at[held]], known.rows[at[held]]
    label, row = np.insert(label, ends, 0), np.insert(row, ends, end)
    return Tokens(np.insert(hashes, ends, 0), np.insert(count, ends, known.ends), label, np.concatenate([[0], label[:-1]]),
                  row, np.concatenate([[end], row[:-1]]), words.first + np.arange(len(words.first)))


def count_pairs(docs: DataFrame, known: Counts) -> np.ndarray:
    """How often each class follows each class in all texts. At most one row per pair reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, part in slices(batch["text"].tolist()):
                tokens = _tokens(part, known)
                pairs += np.bincount(tokens.before * CLASSES + tokens.label, minlength=len(pairs))
        found = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": found, "count": pairs[found]})

    rows = (docs.select("text").mapInPandas(count, "pair int, count long")
            .groupBy("pair").agg(F.sum("count").alias("count")).toPandas())
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[rows["pair"].to_numpy(int)] = rows["count"]
    return pairs.reshape(CLASSES, CLASSES)


def _fit(true: np.ndarray, noise: np.ndarray, offsets: np.ndarray, basis: np.ndarray, start: np.ndarray,
         steps: int, ridge: float) -> np.ndarray:
    """Vectors (row) that tell true counts from noise counts (row, column), given the columns' vectors (``basis``).

    Noise counts ``NOISE`` times. Each step takes the larger of the true and the
    expected count as the curvature, which keeps steps short where the fit is far off.
    """
    both, width, found = true + NOISE * noise, basis.shape[1], start
    squares = (basis[:, :, None] * basis[:, None, :]).reshape(len(basis), -1)
    for _ in range(steps):
        taken = both / (1 + NOISE * np.exp(-np.clip(found @ basis.T + offsets, -30, 30)))
        slope = (true - taken) @ basis - ridge * (found - start)
        curved = (np.maximum(true, taken) @ squares).reshape(-1, width, width) + ridge * np.eye(width, dtype=basis.dtype)
        found = found + np.linalg.solve(curved, slope[:, :, None])[:, :, 0]
    return found


def _with_ones(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([vectors, np.ones((len(vectors), 1), vectors.dtype)], axis=1)


def _log_sums(scores: np.ndarray) -> np.ndarray:
    """Logarithm of each row's sum of exponentials."""
    top = scores.max(axis=1)
    return top + np.log(np.exp(scores - top[:, None]).sum(axis=1))


class ClassVectors(NamedTuple):
    """Vectors of classes as the one before and as the one that follows, and the latter's bias and share of all tokens."""

    after: np.ndarray
    word: np.ndarray
    bias: np.ndarray
    share: np.ndarray


def fit_classes(pairs: np.ndarray, seed: int = 11) -> ClassVectors:
    """Fit both sides in turn to the counts of all pairs of classes."""
    random, size = np.random.default_rng(seed), len(pairs)
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + size)
    noise = pairs.sum(axis=1)[:, None] * share
    after, word = np.zeros((size, DIMENSIONS + 1)), random.standard_normal((size, DIMENSIONS + 1)) * 0.3
    word[:, -1] = 0
    for _ in range(PASSES):
        after = _fit(pairs, noise, word[:, -1], _with_ones(word[:, :-1]), after, *CLASS_FIT)
        word = _fit(pairs.T, noise.T, after[:, -1], _with_ones(after[:, :-1]), word, *CLASS_FIT)
    return ClassVectors(*(x.astype(np.float32) for x in (after[:, :-1], word[:, :-1], word[:, -1] + np.log(share), share)))


def train(pairs: np.ndarray, seed: int = 11) -> np.ndarray:
    """Log10 probabilities of each class (column) after each class (row)."""
    fitted = fit_classes(pairs, seed)
    scores = fitted.after.astype(float) @ fitted.word.T + fitted.bias
    return (scores - _log_sums(scores)[:, None]) / np.log(10)


def fit_words(docs: DataFrame, known: Counts, pairs: np.ndarray, fitted: ClassVectors) -> tuple[np.ndarray, np.ndarray]:
    """Each row's vector for what follows it, and for where it stands within its class.

    The last column of the first is what normalises it over all classes; that of
    the second is its bias.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed() -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            part = keys // (2 * CLASSES * FITTED)
            parts, first = np.unique(part, return_index=True)
            inside = (keys - part * (2 * CLASSES * FITTED)).astype(np.int32)
            cut = lambda values: [x.tobytes() for x in np.split(values, first[1:])]
            return pd.DataFrame({"part": parts, "keys": cut(inside), "counts": cut(counts.astype(np.int32))})

        held, size = [], 0
        for batch in batches:
            for _, texts in slices(batch["text"].tolist()):
                tokens = _tokens(texts, known)
                held += [tokens.row_before.astype(np.int64) * (2 * CLASSES) + tokens.label,
                         tokens.row.astype(np.int64) * (2 * CLASSES) + CLASSES + tokens.before]
                size += 2 * len(tokens.row)
                if size >= COUNTED:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    follows = pairs.astype(np.float32)
    class_masses = np.bincount(known.row_classes, known.masses, CLASSES)
    within = (known.masses / class_masses[known.row_classes]).astype(np.float32)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        own = slice(part * FITTED, min((part + 1) * FITTED, len(known.masses)))
        classes = known.row_classes[own]
        counts = np.zeros(len(classes) * 2 * CLASSES, np.float32)
        for keys, more in zip(rows["keys"], rows["counts"]):
            counts[np.frombuffer(keys, np.int32)] += np.frombuffer(more, np.int32)
        next_class, last_class = counts.reshape(-1, 2, CLASSES).transpose(1, 0, 2)
        start = np.concatenate([fitted.after[classes], np.zeros((len(classes), 1), np.float32)], axis=1)
        after = _fit(next_class, next_class.sum(axis=1)[:, None] * fitted.share, fitted.bias - np.log(fitted.share),
                     _with_ones(fitted.word), start, *WORD_FIT)
        after[:, -1] = -_log_sums(after[:, :-1] @ fitted.word.T + fitted.bias)
        word = _fit(last_class, follows[:, classes].T * within[own, None], np.float32(0), _with_ones(fitted.after), np.zeros_like(start), *WORD_FIT)
        word[:, -1] += np.log(within[own])
        return pd.DataFrame({"part": [part], "after": [after.astype(np.float32).tobytes()], "word": [word.astype(np.float32).tobytes()]})

    found = (docs.select("text").mapInPandas(count, "part int, keys binary, counts binary")
             .groupBy("part").applyInPandas(fit, "part int, after binary, word binary").toPandas())
    # Rows of a part without any token keep their class's vector.
    after = np.concatenate([fitted.after[known.row_classes], np.zeros((len(known.masses), 1), np.float32)], axis=1)
    word = np.zeros_like(after)
    word[:, -1] = np.log(within)
    for a in range(0, len(after), FITTED):
        after[a:a + FITTED, -1] = -_log_sums(after[a:a + FITTED, :-1] @ fitted.word.T + fitted.bias)
    for part, x, y in found.itertuples(index=False):
        own = slice(part * FITTED, (part + 1) * FITTED)
        after[own], word[own] = (np.frombuffer(v, np.float32).reshape(-1, DIMENSIONS + 1) for v in (x, y))
    return after, word


class Model(NamedTuple):
    """All vectors, and what normalises the words of a class (column) after each class (row)."""

    classes: ClassVectors
    after: np.ndarray
    word: np.ndarray
    norms: np.ndarray

    def log10(self, row_before: np.ndarray, before: np.ndarray, row: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Log10 probability of each row of words after the one before it."""
        scores = np.einsum("ij,ij->i", self.after[row_before, :-1], self.classes.word[label])
        scores += self.after[row_before, -1] + self.classes.bias[label]
        inside = np.einsum("ij,ij->i", self.word[row, :-1], self.classes.after[before]) + self.word[row, -1] - self.norms[before, label]
        return (scores + np.where(label > SINGLE, inside, 0)) / np.float32(np.log(10))


def learn_model(docs: DataFrame, known: Counts) -> Model:
    """Fit the vectors of all classes and words to the texts of ``docs``."""
    pairs = count_pairs(docs, known)
    fitted = fit_classes(pairs)
    after, word = fit_words(docs, known, pairs, fitted)
    norms, order = np.zeros((CLASSES, CLASSES), np.float32), np.argsort(known.row_classes, kind="stable")
    first = np.searchsorted(known.row_classes[order], np.arange(CLASSES + 1))
    for label in range(1 + SINGLE, CLASSES):
        norms[:, label] = _log_sums(_with_ones(fitted.after) @ word[order[first[label]:first[label + 1]]].T)
    return Model(fitted, after, word, norms)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a model learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    single word counts, one added to each) and ``score`` (by the model). A null
    text has only its end.
    """
    learned = docs.where(training)
    counted = stored(count_words(learned), "word-counts")
    known = gather_counts(counted, learned.count())
    model = learn_model(learned, known)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = np.log10(known.tokens + known.distinct + 1)
        rare_sizes = np.log10(np.maximum(known.group_sizes, 0) + 1)
        for batch in batches:
            for at, part in slices(batch["text"].tolist()):
                tokens = _tokens(part, known)
                held, rare = tokens.count >= 0, (tokens.row >= known.own) & (tokens.label > SINGLE)
                counts = np.log10(np.maximum(tokens.count, 0) + 1)
                scores = model.log10(tokens.row_before, tokens.before, tokens.row, tokens.label).astype(np.float64)
                scores[rare] += counts[rare] - rare_sizes[tokens.label[rare] - 1 - SINGLE]
                total = lambda values: np.add.reduceat(values, tokens.first[:-1])
                rest = np.split(tokens.word[~held], np.cumsum(total((~held).astype(np.int64)))[:-1])
                rows = batch.iloc[at:at + len(part)]
                yield pd.DataFrame({"row": rows["row"], "doc_id": rows["doc_id"], "held_out": rows["held_out"],
                                    "n_tokens": np.diff(tokens.first), "n_known": total((tokens.count > 0).astype(np.int64)),
                                    "base_score": total(counts - every), "score": total(scores), "rest": rest})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", (~training).alias("held_out"), "text")
                    .mapInPandas(score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                        "base_score double, score double, rest array<long>"), "scored")
    rest = (scored.select("row", F.explode("rest").alias("word")).join(counted.select("word", "count"), "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rest").join(rest, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
                    (F.col("score") + more).alias("score")))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them (by the checksum of their ids)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
