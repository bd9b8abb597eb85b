"""Periods by record dates, nested product lines, and drives over any span."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from diskfleet.operators import presence, product_lines
from diskfleet.session import work_dir


def test_longest_of_nested_prefixes_decides(spark):
    draw = random.Random(2)
    text = lambda most: "".join(draw.choices("aAé ", k=draw.randint(0, most)))
    rules, models = [text(5) for _ in range(150)] + [None], [text(9) for _ in range(400)] + [None]
    found = product_lines.longest_prefixes(spark.createDataFrame([(m,) for m in models], "model string"),
                                           spark.createDataFrame([(p,) for p in rules], "prefix string")).collect()
    want = {m: max((p for p in rules if p is not None and m.startswith(p)), key=len, default=None) for m in models if m is not None}
    assert {r.model: r.prefix for r in found} == {m: p for m, p in want.items() if p is not None}


def test_drives_between_any_days(spark):
    draw, root = random.Random(6), work_dir(spark, "presence-test")
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(day(draw.randrange(60)), f"S{draw.randrange(80)}", draw.choice([0, 0, 0, 1, None])) for _ in range(500)]
    rows += rows[:50] + [(None, "S1", 1), (day(3), None, 1)]
    draw.shuffle(rows)
    for part in (rows[:200], rows[150:], []):  # later additions bring new drives and rows of earlier days
        presence.add_records(spark.createDataFrame(part, "date date, serial_number string, failure int"), root)
    for _ in range(5):
        a, b = sorted((draw.randrange(60), draw.randrange(60)))
        reported, failed = defaultdict(int), set()
        for date, serial, failure in rows:
            if date and serial and day(a) <= date <= day(b):
                reported[serial] += 1
                if failure == 1:
                    failed.add(serial)
        assert tuple(presence.drives_between(spark, root, day(a), day(b)).first()) == (len(reported), len(failed))
