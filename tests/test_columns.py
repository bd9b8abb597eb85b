"""Row-level operators, report row counts and listing filters against SQL."""

from __future__ import annotations

import pytest

from diskfleet.operators import columns as C


def test_prefix_tests_are_case_sensitive_and_untrimmed(spark):
    df = spark.createDataFrame([("STEC S1",), (" ST4000",), ("st4000",), ("Seagate X",), (None,)], "model string")
    out = {r.model: r.seagate for r in C.prefix_flags(df).collect()}
    assert out == {"STEC S1": True, " ST4000": False, "st4000": False, "Seagate X": True, None: None}
