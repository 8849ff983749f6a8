"""The manifest's trees and proofs against a plain recursive version.  All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received_text string, path int, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and per leaf the digests before and after its node on each level."""
    nodes, paths = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
        nodes = [(sha("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5]))) for s in sources]
    trees = [tree([leaf_of(*r[:5]) for r in g]) for g in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for r, path in zip(group, paths):
            end = leaf_of(r[0], r[5], *r[2:5])
            for before, after in path + top:
                end = sha(before + end + after)
            out.append((r[0], leaf_of(*r[:5]), subroot, root, sha("".join(b + a for b, a in path + top)), end, end == root))
    return sorted(out, key=str)


def row(i, source, text="Some Text", changed=False):
    return (i, text, "en", source, 9, text.lower() if changed and text else text, 1, "x")


MANY = [row(i, "hot", f"Text {i}", i % 5 == 0) for i in range(300)]  # three levels
ODD = [row(1000, None, None), row(1001, None, ""), row(1002, "é", "É Ä", True), row(1003, "z"), row(1003, "z"), row(None, "z"), row(1004, "")]


@pytest.mark.parametrize("rows", [
    MANY + ODD + [row(2000 + i, f"s{i}") for i in range(20)],  # two levels above the sources
    MANY[:16], MANY[:17], MANY[:1], MANY[:1] + ODD[:1],
])
def test_manifest_matches_a_recursive_version(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = merkle_manifest.verified(docs, {"text": "received_text"}).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_proofs_keep_other_columns_and_fold_to_the_root(spark):
    rows = spark.createDataFrame([(i, "a" if i % 3 else "b", sha(str(i)), [i]) for i in range(50)], "id int, part string, leaf string, more array<int>")
    proven = merkle_manifest.with_proofs(rows, "part", ["id"], "leaf")
    assert proven.columns == [*rows.columns, "subroot", "root", "path"]
    right = merkle_manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")
    assert proven.where(right & (F.col("more")[0] == F.col("id"))).count() == 50


def test_no_rows_give_no_rows(spark):
    assert merkle_manifest.verified(spark.createDataFrame([], SCHEMA)).count() == 0
