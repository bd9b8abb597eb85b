"""Which groups of near duplicates a set of shingles is compared with."""

from __future__ import annotations

from diskfleet.llm import jaccard

SETS = "set_id long, size long, shingles array<long>, group long"


def test_sets_visit_only_groups_that_share_their_rare_shingles(spark):
    """Shingles stand from rare to common. Set 1 has 5 and 7 among its rare ones; group 20 holds 5 only as a common one."""
    sets = spark.createDataFrame([(1, 8, [5, 7, 11, 13, 17, 19, 23, 90], 90), (2, 8, [1, 2, 4, 10, 14, 16, 5, 20], 20),
                                  (3, 8, [7, 8, 22, 25, 26, 28, 29, 30], 30)], SETS)
    assert [tuple(r) for r in jaccard._hits(sets).collect()] == [(1, 30)]


def test_groups_are_opened_only_if_they_can_cover_a_set(spark):
    """Group 30 has 6 of set 1's 8 shingles, as many as a link needs; group 40 has 4."""
    sets = spark.createDataFrame([(1, 8, [-5, 7, 11, 13, 17, 19, 23, 90], 90), (2, 8, [-5, 7, 11, 13, 1, 2, 4, 30], 30),
                                  (3, 8, [17, 19, 8, 10, 14, 16, 20, 30], 30), (4, 8, [-5, 7, 11, 13, 1, 2, 4, 40], 40)], SETS)
    hits = spark.createDataFrame([(1, 30), (1, 40)], "set_id long, other long")
    assert [tuple(r) for r in jaccard._visits(hits, sets, jaccard._matrix(sets, hits)).collect()] == [(1, 30)]
