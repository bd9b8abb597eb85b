"""Brand classification of drive model strings.

A brand is read off the model string's prefix. Matching is case-sensitive and
does not trim, so ``" ST4000"`` and ``"st4000"`` are not Seagate while
``"STEC S1"`` is. The rules stay a Catalyst ``CASE WHEN`` expression, so the
classification runs inside whole-stage codegen and folds with other
projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Brand prefix rules in evaluation order: (model prefixes, brand). The first
# rule with a matching prefix wins.
BRAND_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("CT",), "Crucial"),
    (("DELLBOSS",), "Dell BOSS"),
    (("HGST",), "HGST"),
    (("ST", "Seagate"), "Seagate"),
    (("TOSHIBA",), "Toshiba"),
    (("WDC",), "Western Digital"),
)

# Brand of a model no rule matches, and of a null model.
DEFAULT_BRAND = "Other"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_prefix(col: Column | str, prefixes: Sequence[str]) -> Column:
    """True when the string starts with any of ``prefixes`` (case-sensitive)."""
    col = _as_column(col)
    tests = [col.startswith(p) for p in prefixes]
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def brand_of(model: Column | str = "model",
             rules: Sequence[tuple[Sequence[str], str]] = BRAND_RULES,
             default: str = DEFAULT_BRAND) -> Column:
    """Brand of a model string by the first matching prefix rule."""
    model = _as_column(model)
    expr = None
    for prefixes, brand in rules:
        test = has_prefix(model, prefixes)
        expr = F.when(test, F.lit(brand)) if expr is None else expr.when(test, F.lit(brand))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def with_brand(df: DataFrame, model: str = "model", name: str = "brand",
               rules: Sequence[tuple[Sequence[str], str]] = BRAND_RULES,
               default: str = DEFAULT_BRAND) -> DataFrame:
    """Add a ``brand`` column classified from ``model``."""
    return df.withColumn(name, brand_of(F.col(model), rules, default))


def brand_sql(model: str = "model") -> str:
    """The same rules as a SQL ``CASE`` expression, for SQL-side checks."""
    parts = []
    for prefixes, brand in BRAND_RULES:
        test = " OR ".join(f"starts_with({model}, '{p}')" for p in prefixes)
        parts.append(f"WHEN {test} THEN '{brand}'")
    return "CASE " + " ".join(parts) + f" ELSE '{DEFAULT_BRAND}' END"
