"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The vocabulary is a sentencepiece BPE model with identity normalisation, a
dummy prefix and byte fallback. Its merges never join a space to a character
before it, so a text falls into units (spaces and the characters after them),
and the last token of every prefix of a unit decides how the unit goes on.

A state of the transducer holds the characters that a longer token could still
reach back to and, for each position among them, the token that ends there and
the number of tokens so far. Reading a character leads to exactly one next
state and emits the change in the number of tokens. States are compiled when a
text first reaches them, as lazy regular-expression automata do, and dropped
together when they get many.

A text is cut into chunks that are counted independently. A chunk's state map
says what it does to any state that reaches it: up to its first unit the state
matters, after that it does not. Maps compose associatively, so a prefix scan
over the chunks gives the count of the whole text.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from diskfleet.sources.tables import read_table

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MAX_STATES = 200_000
MAX_UNITS = 500_000
CHUNK_CHARS = 1 << 16
MAX_TOKENS = 4096


class Vocabulary:
    """Pieces of a BPE model with their merge scores."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in usual}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("a piece joins a space to a character before it, so texts don't fall into units")
        self.prefixes = {piece[:k] for piece in self.scores for k in range(1, len(piece))}
        self._follows: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text: the best-scored (then leftmost) pair joins until none can."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                break
            _, i = min(scored)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can come after ``left`` (or first, if that is empty): their joint text has just these tokens."""
        pair = left, right
        if pair not in self._follows:
            if len(self._follows) > 1_000_000:
                self._follows.clear()
            self._follows[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return self._follows[pair]


class State(dict):
    """A transducer state: maps a character to the next state and the number of tokens emitted."""

    __slots__ = ("machine", "recent", "ends")

    def __init__(self, machine: Transducer, recent: str, ends: tuple[tuple[str, int] | None, ...]):
        super().__init__()
        self.machine, self.recent, self.ends = machine, recent, ends

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.machine.compile(self, char)
        return step


class Transducer:
    """Counts the tokens of texts, compiling states as they are reached."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.states: dict[tuple, State] = {}
        self.units: dict[str, int] = {}
        self.start = self._state("", (("", 0),))

    def _state(self, recent: str, ends: tuple[tuple[str, int] | None, ...]) -> State:
        """``ends`` has the last token and a relative count for each position from before ``recent`` to after it,
        or None where no longer token can start."""
        key = recent, ends
        if key not in self.states:
            self.states[key] = State(self, recent, ends)
        return self.states[key]

    def compile(self, state: State, char: str) -> tuple[State, int]:
        words = self.vocabulary
        if char not in words.scores:  # its UTF-8 bytes are a token each, and nothing merges across them
            return self.start, len(char.encode("utf-8", "replace"))
        if char == SPACE and state.recent.strip(SPACE):
            state = self.start
        recent = state.recent + char
        for k, before in enumerate(state.ends):  # the token that ends here is the only one that can follow what ends before it
            if before and (token := recent[k:]) in words.scores and words.follows(before[0], token):
                count = before[1] + 1
                break
        else:
            raise ValueError(f"no token ends {recent!r}")
        open_at = [k for k, before in enumerate(state.ends) if before and recent[k:] in words.prefixes]
        first = open_at[0] if open_at else len(recent)
        ends = [None] * (len(recent) - first) + [(token, 0)]
        for k in open_at:
            ends[k - first] = state.ends[k][0], state.ends[k][1] - count
        return self._state(recent[first:], tuple(ends)), count

    def run_units(self, text: str) -> tuple[State, int]:
        """Like ``run`` from the start state, for a text that begins a unit.

        Every unit but the last is one transition from the start state back to
        it, which frequent units take without reading their characters again.
        """
        *units, last = UNIT.findall(text)
        total = 0
        for unit in units:
            emitted = self.units.get(unit)
            if emitted is None:
                emitted = self.units[unit] = self.run(self.start, unit)[1]
            total += emitted
        state, emitted = self.run(self.start, last)
        return state, total + emitted

    def run(self, state: State, text: str) -> tuple[State, int]:
        """The state after ``text`` and the tokens it adds."""
        total = 0
        for char in text:
            state, emitted = state[char]
            total += emitted
        return state, total

    def forget(self) -> None:
        """Drop what is compiled once there is much of it; texts then compile what they need again."""
        if len(self.units) > MAX_UNITS:
            self.units.clear()
        if len(self.states) > MAX_STATES:
            for state in self.states.values():
                state.clear()
            self.states.clear()
            self.start = self._state("", (("", 0),))


class ChunkMap(NamedTuple):
    """What a chunk does to a state: read ``head``, then end in ``state`` with ``count`` more tokens.

    ``state`` is None while the chunk has no unit start, so that all of it is head.
    """

    head: str
    state: State | None
    count: int


def chunk_map(machine: Transducer, text: str) -> ChunkMap:
    """The state map of a chunk whose spaces are already ``SPACE``."""
    cut = next((i for i in range(1, len(text)) if text[i] == SPACE != text[i - 1]), None)
    if cut is None:
        return ChunkMap(text, None, 0)
    return ChunkMap(text[:cut], *machine.run_units(text[cut:]))


def compose(machine: Transducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of chunk ``a`` followed by chunk ``b``."""
    if a.state is None:
        return ChunkMap(a.head + b.head, b.state, b.count)
    state, added = machine.run(a.state, b.head)
    return ChunkMap(a.head, b.state or state, a.count + added + b.count)


def prefix_scan(machine: Transducer, maps: list[ChunkMap]) -> list[ChunkMap]:
    """Composition of the first 1, 2, ... maps: neighbours pair up, so all pairs of a level are independent."""
    if len(maps) < 2:
        return maps
    pairs = prefix_scan(machine, [compose(machine, a, b) for a, b in zip(maps[::2], maps[1::2])])
    return [maps[0], *(pairs[i // 2] if i % 2 else compose(machine, pairs[i // 2 - 1], maps[i]) for i in range(1, len(maps)))]


def count_tokens(machine: Transducer, text: str, chunk: int = CHUNK_CHARS) -> int:
    """Number of tokens of a whole text."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    maps = [chunk_map(machine, text[i:i + chunk]) for i in range(0, len(text), chunk)]
    whole = prefix_scan(machine, maps)[-1]
    total = machine.run(machine.start, whole.head)[1] + whole.count
    machine.forget()
    return total


def _kept_machine(model_file: str) -> Transducer:
    """The transducer that a Python worker keeps from task to task, with the states that it has compiled.

    What a task brings along is unpickled anew each time, so it can't hold the
    machine itself; the worker's table of modules lasts.
    """
    kept = sys.modules.setdefault("token_transducers", types.ModuleType("token_transducers")).__dict__
    if model_file not in kept:
        kept[model_file] = Transducer(Vocabulary(model_file))
    return kept[model_file]


def token_count(text: str | Column, model_file: str) -> Column:
    """Tokens of a text column by the model in ``model_file`` (readable on every executor); a null text has none."""
    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = _kept_machine(model_file)
        for texts in batches:
            yield pd.Series([count_tokens(machine, t) if isinstance(t, str) else 0 for t in texts], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, model_file: str, limit: int = MAX_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every row."""
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count("text", model_file).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents by the 32k-piece model in the folder ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
