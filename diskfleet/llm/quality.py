"""Quality rules with thresholds that follow each language and source.

Instead of fixed cutoffs, every measure's usual range is read from quantile
sketches of the documents with the same language and source. Sketches are
small and merge, so they build in one distributed aggregation, and small
groups borrow from the sketch of their whole language.

Junk must not widen its own range. So the spread is read between the median and
the quartiles, and a source is held near the range of its language.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from diskfleet.llm.stored import stored
from diskfleet.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a UTF-8 character rather than begin one.
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Groups with fewer usable documents are judged by their language, then by all documents.
MIN_GROUP = 200
#: How many times the distance from the median to the upper (lower) quartile a measure may lie outside the median.
REACH = 6.0


class Measure(NamedTuple):
    """A share of ``part`` in ``whole``, and how its range is set.

    ``least`` is the smallest spread, for groups where most documents are equal.
    ``chance``, divided by the root of ``whole``, is what short texts may differ by
    chance. ``beyond`` is how far a source's range may reach outside its language's.
    """

    part: str
    whole: str
    least: float
    chance: float
    beyond: float


MEASURES = {"symbol_share": Measure("n_symbols", "word_chars", 0.0005, 0.3, 0.03),
            "duplicate_line_share": Measure("n_dup_lines", "n_lines", 0.002, 1.0, 0.2),
            "repeat_share": Measure("n_repeat_words", "n_words", 0.002, 3.0, 0.1),
            "word_length": Measure("word_chars", "n_words", 0.02, 10.0, 1.5)}
#: The one measure of which too little is as odd as too much, and which differs between languages by nature.
LENGTH = "word_length"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _count(text: str | None) -> tuple[int, ...]:
    if not isinstance(text, str):
        return 0, 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    joined = b"".join(words)
    chars = len(joined.translate(None, CONTINUATION))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), chars, len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Words, characters in words, symbols, lines with a word, repeated lines and words in repeated windows.

    A null text counts as an empty one. A repeated line equals an earlier line;
    a repeated window is three words that occur in this order twice or more.
    """
    return pd.DataFrame([_count(text) for text in texts], columns=_COUNTS)


def _measures(counts: str) -> dict[str, Column]:
    return {name: F.try_divide(F.col(f"{counts}.{m.part}"), F.col(f"{counts}.{m.whole}")) for name, m in MEASURES.items()}


def base_failed(counts: str) -> Column:
    """Too few words, or over half of them in repeated windows."""
    return ((F.col(f"{counts}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{counts}.n_words")))


def _ranges(sketches: DataFrame, name: str) -> DataFrame:
    """Replace the sketches by a struct ``name`` of their number of rows and each measure's median and range."""
    at = lambda measure, rank: F.kll_sketch_get_quantile_double(measure, F.lit(rank))
    fields = [F.col("rows")]
    for measure, m in MEASURES.items():
        middle = at(measure, 0.5)
        fields += [middle.alias(f"middle_{measure}"),
                   (middle - REACH * F.greatest(middle - at(measure, 0.25), F.lit(m.least))).alias(f"low_{measure}"),
                   (middle + REACH * F.greatest(at(measure, 0.75) - middle, F.lit(m.least))).alias(f"high_{measure}")]
    keys = [key for key in ("lang", "source") if key in sketches.columns]
    return sketches.where("rows > 0").select(*keys, F.struct(*fields).alias(name))


def _held(own: str, wider: str, measures: list[str]) -> Column:
    """The ranges of ``own``, held near those of the ``wider`` group.

    A small group takes the wider group's ranges. So does one whose median lies
    far outside them, for there most documents are odd.
    """
    fields = []
    for name, m in MEASURES.items():
        low, high, middle = (F.col(f"{own}.{end}_{name}") for end in ("low", "high", "middle"))
        if name in measures:
            least, most = F.col(f"{wider}.low_{name}") - m.beyond, F.col(f"{wider}.high_{name}") + m.beyond
            sound = middle.between(least, most)
            low = F.when(sound, F.greatest(low, least)).otherwise(F.col(f"{wider}.low_{name}"))
            high = F.when(sound, F.least(high, most)).otherwise(F.col(f"{wider}.high_{name}"))
        fields += [low.alias(f"low_{name}"), high.alias(f"high_{name}")]
    ends = [f"{end}_{name}" for name in MEASURES for end in ("low", "high")]
    return F.when(F.col(f"{own}.rows") >= MIN_GROUP, F.struct(*fields)).otherwise(
        F.struct(*(F.col(f"{wider}.{end}").alias(end) for end in ends)))


def learn_thresholds(counted: DataFrame) -> DataFrame:
    """The allowed range of every measure for each ``lang`` and ``source``.

    ``counted`` has ``lang``, ``source`` and ``counts``; documents that fail the
    base rules don't shape the ranges. One row per pair (nulls are values too),
    with ``low_`` and ``high_`` columns.
    """
    usable = counted.where(~base_failed("counts")).select("lang", "source", *(
        value.alias(name) for name, value in _measures("counts").items()))
    pairs = usable.groupBy("lang", "source").agg(F.count("*").alias("rows"), *(
        F.kll_sketch_agg_double(name).alias(name) for name in MEASURES))
    pairs = stored(pairs, "quality-sketches")
    merged = lambda *keys: pairs.groupBy(*keys).agg(F.sum("rows").alias("rows"), *(
        F.kll_merge_agg_double(name).alias(name) for name in MEASURES))
    languages = _ranges(merged("lang"), "in_language").withColumnRenamed("lang", "language")
    own = _ranges(pairs, "own").withColumnsRenamed({"lang": "own_lang", "source": "own_source"})
    known = (counted.select("lang", "source").distinct()
             .join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
             .join(languages, F.col("lang").eqNullSafe(F.col("language")), "left")
             .join(F.broadcast(_ranges(merged(), "everywhere")), F.lit(True), "left"))
    shares = [name for name in MEASURES if name != LENGTH]
    wide = known.withColumn("wide", _held("in_language", "everywhere", shares))
    return stored(wide.select("lang", "source", _held("own", "wide", list(MEASURES)).alias("range"))
                  .select("lang", "source", "range.*"), "quality-thresholds")


def judge(counted: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``counted`` (with ``lang``, ``source``, ``counts``).

    Measures without a value, or thresholds without documents behind them,
    reject nothing. Fewer symbols or repeats than usual are no fault.
    """
    limits = thresholds.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    inside = F.lit(True)
    for name, value in _measures("counts").items():
        chance = F.try_divide(F.lit(MEASURES[name].chance), F.sqrt(F.col(f"counts.{MEASURES[name].whole}")))
        inside &= F.coalesce(value <= F.col(f"high_{name}") + chance, F.lit(True))
        if name == LENGTH:
            inside &= F.coalesce(value >= F.col(f"low_{name}") - chance, F.lit(True))
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("base_failed", base_failed("counts"))
            .withColumn("kept", ~F.col("base_failed") & inside)
            .drop(*limits.columns))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Texts are counted once for the thresholds and once for the verdict, so they
    never have to be matched by id.
    """
    rows = docs.select("lang", "source", F.struct(*docs.columns).alias("row"), text_counts("text").alias("counts"))
    thresholds = learn_thresholds(rows.select("lang", "source", "counts"))
    return judge(rows, thresholds).where("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict for every document, one row per row."""
    counted = stored(docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")), "text-counts")
    return judge(counted, learn_thresholds(counted)).select(
        "doc_id", *(f"counts.{name}" for name in _COUNTS if name != "n_lines"), "base_failed", "kept")


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_report(read_table(spark, tables_dir, "documents"))
