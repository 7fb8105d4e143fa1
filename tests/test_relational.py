"""Relational helpers against the SQL they stand for."""

from __future__ import annotations

import duckdb

from comparisons import as_bag
from tallyframe.operators.relational import exclude_keys, stage_result, union_distinct


def _duck(sql, left, right):
    con = duckdb.connect()
    con.execute("CREATE TABLE l (k BIGINT, v VARCHAR)")
    con.execute("CREATE TABLE r (k BIGINT)")
    con.executemany("INSERT INTO l VALUES (?, ?)", left)
    if right:
        con.executemany("INSERT INTO r VALUES (?)", [(k,) for k in right])
    return con.sql(sql).fetchall()


def test_exclude_keys_matches_not_in_and_anti_join(spark):
    left = [(1, "a"), (2, "b"), (None, "c"), (3, "d")]
    for right in ([2], [2, None], [None], []):
        ldf = spark.createDataFrame(left, "k bigint, v string")
        rdf = spark.createDataFrame([(k,) for k in right], "k bigint")
        aware = exclude_keys(ldf, rdf, "k", null_aware=True).select("k", "v").collect()
        assert as_bag(aware) == as_bag(_duck("SELECT * FROM l WHERE k NOT IN (SELECT k FROM r)", left, right))
        plain = exclude_keys(ldf, rdf, "k").select("k", "v").collect()
        expected = _duck("SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.k = l.k)", left, right)
        assert as_bag(plain) == as_bag(expected)


def test_union_distinct_and_staging(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([("x", 2), (None, 3)], "v string, k bigint")
    assert as_bag(union_distinct(a, b).select("k", "v").collect()) == as_bag([(1, None), (2, "x"), (3, None)])
    staged = stage_result(a, "rows")
    assert as_bag(staged.collect()) == as_bag(a.collect()) and staged.inputFiles()
