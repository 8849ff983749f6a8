"""Suggested key repairs and candidate keys against brute force, with plans that survive hot keys."""

import itertools
import random

import pytest

from tallyhouse import jobs
from tallyhouse.operators.candidate_keys import candidate_keys
from tallyhouse.operators.key_repairs import one_typo_apart
from tallyhouse.sources.schemas import SOURCE_NAMES
from tallyhouse.sources.tables import read_source
from tests.conftest import data_dir
from tests.test_shuffle_joins import plan_of


def typos(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    out |= {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def test_keys_one_typo_apart(spark):
    r, letters = random.Random(1), "ABé😀"
    words = {"".join(r.choice(letters) for _ in range(r.randrange(0, 6))) for _ in range(400)}
    orphans, known = set(sorted(words)[::2]), set(sorted(words)[1::2])
    a = spark.createDataFrame([("x", w) for w in orphans] + [("y", "AB")], "link string, orphan_key string")
    b = spark.createDataFrame([("x", w) for w in known], "link string, known_key string")
    got = {tuple(row) for row in one_typo_apart(a, b).collect()}
    assert got == {("x", w, k) for w in orphans for k in typos(w, letters) & known}


def test_key_forms_stay_off_the_driver(spark):
    source = data_dir("sf0.001")
    for df in (jobs.suggest_key_repairs(spark, source), one_typo_apart(*(spark.range(9).selectExpr("'x' as link", f"string(id) as {k}") for k in ("orphan_key", "known_key")))):
        joins = [line for line in plan_of(df).splitlines() if "Join" in line and "form" in line]
        assert joins and not any("Broadcast" in line for line in joins)


def test_repairs_of_the_sources(spark):
    source = data_dir("odd")
    rows = jobs.suggest_key_repairs(spark, source).collect()
    rates = {r.link: r.unmatched_rows for r in jobs.key_match_rates(spark, source).collect()}
    assert len({(r.link, r.orphan_key, r.suggested_key) for r in rows}) == len(rows) > 0
    customers = {str(r[0]) for r in jobs.silver_customers(spark, source).select("cst_id").collect()}
    orphans = {}
    for r in jobs.silver_sales(spark, source).where("sls_cust_id is not null").select("sls_cust_id").collect():
        if str(r[0]) not in customers:
            orphans[str(r[0])] = orphans.get(str(r[0]), 0) + 1
    want = {(o, k, n, len(typos(o, "-0123456789") & customers)) for o, n in orphans.items() for k in typos(o, "-0123456789") & customers}
    assert {tuple(r)[1:] for r in rows if r.link == "sales_customer"} == want
    for link in rates:
        assert sum({r.orphan_key: r.orphan_rows for r in rows if r.link == link}.values()) <= rates[link]


def brute_keys(columns, rows):
    rows, keys = set(rows), []
    if len(rows) < 2:
        return []
    for size in range(len(columns) + 1):
        for chosen in itertools.combinations(range(len(columns)), size):
            if not any(set(k) <= set(chosen) for k in keys) and len({tuple(row[i] for i in chosen) for row in rows}) == len(rows):
                keys.append(chosen)
    return sorted(sorted(columns[i] for i in k) for k in keys)


@pytest.mark.parametrize("seed", range(4))
def test_candidate_keys_of_random_tables(spark, seed):
    r, columns = random.Random(seed), ["a", "b", "c", "d", "e"]
    rows = [tuple(r.choice([None, "", "x", "X", "x ", "y"][: 2 + i]) for i in range(5)) for _ in range(r.choice([2, 12, 40]))]
    df = spark.createDataFrame(rows + rows[:3], ", ".join(f"{c} string" for c in columns))
    assert sorted(sorted(k) for k in candidate_keys(df)) == brute_keys(columns, rows)


def test_first_rows_leave_the_result_of_the_whole_table(spark):
    # In the first rows each column alone is a key; further down only both together are.
    rows = [(None, "x"), ("x", None), ("a", "b"), ("c", "d"), ("a", "d"), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    assert [candidate_keys(df, n) for n in (1, 3, 9)] == [[frozenset("ab")]] * 3


def test_tables_without_different_rows_have_no_key(spark):
    df = spark.createDataFrame([(1, None)] * 3, "a int, b string")
    assert candidate_keys(df) == candidate_keys(df.where("false")) == []


def test_candidate_keys_of_the_sources(spark):
    source = data_dir("odd")
    got = {}
    for r in jobs.candidate_keys(spark, source).collect():
        assert r.column_count == len(r.key_columns.split(","))
        got.setdefault(r.table_name, []).append(sorted(r.key_columns.split(",")))
    for name in SOURCE_NAMES:
        df = read_source(spark, source, name)
        assert sorted(got.get(name, [])) == brute_keys(df.columns, map(tuple, df.collect())), name
