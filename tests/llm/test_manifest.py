"""Hash trees against a plain construction, level by level."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from diskfleet.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_leaf(doc, text, lang, source, n_chars):
    fields = (doc, source, lang, n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes, fanout=2):
    """Root of a list of digests, and each leaf's siblings (left, right) per level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in groups[k]:
                    paths[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        groups = [[leaf for k in run for leaf in groups[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Audit of rows (doc_id, text, lang, source, n_chars), by plain Python."""
    langs = defaultdict(list)
    for row in rows:
        langs[row[2]].append((row[0] is not None, row[0] or 0, row_leaf(*row), row))
    names = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: climb([leaf for _, _, leaf, _ in sorted(langs[name], key=lambda x: x[:3])]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    for name, top in zip(names, tops):
        for (_, _, leaf, row), path in zip(sorted(langs[name], key=lambda x: x[:3]), trees[name][1]):
            path, folded = path + top, leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None:
                folded = row_leaf(*row[:4], row[4] + 1)
            for left, right in path:
                folded = digest(left, folded, right)
            yield (row[0], leaf, trees[name][0], root, digest(*(a + b for a, b in path)), folded, folded == root)


@pytest.fixture
def made():
    rows = [(i * 3, f"text {i} é", ("aa", "b", None, "ß", "lone")[min(i % 5, 3) if i else 4], f"s{i % 3}" if i % 4 else None, i if i % 6 else None)
            for i in range(700)]
    return rows + [(None, None, None, None, None), (12, "", "aa", "", 0), (12, "", "aa", "", 0), (-5, "x\x00y", "aa", "s", 3)]


def as_table(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, lang string, source string, n_chars int, root string")


def test_every_row_has_the_root_and_proof_of_a_plain_tree(spark, made, monkeypatch):
    for block in (manifest.BLOCK_ROWS, 4):  # the second takes many tables to reach the top
        monkeypatch.setattr(manifest, "BLOCK_ROWS", block)
        assert Counter(map(tuple, manifest.audit_documents(as_table(spark, made)).collect())) == Counter(expected(made))


def test_wide_runs_have_all_siblings(spark):
    leaves = [digest(str(i)) for i in range(50)]
    root, paths = climb(leaves, 3)
    table = spark.createDataFrame([(i, "g", leaf) for i, leaf in enumerate(leaves)], "id int, part string, digest string")
    found = {r.id: r for r in manifest.build_manifest(table, "part", ["id"], 3).withColumn("folded", manifest.fold_path(F.col("digest"), F.col("path"))).collect()}
    assert all(found[i].subroot == found[i].root == found[i].folded == root for i in range(50))
    assert [[tuple(step) for step in found[i].path] for i in range(50)] == paths


def test_one_row_and_no_rows(spark):
    one = [(7, "alone", None, None, 5)]
    assert [tuple(r) for r in manifest.audit_documents(as_table(spark, one)).collect()] == list(expected(one))
    assert manifest.audit_documents(as_table(spark, [])).count() == 0
