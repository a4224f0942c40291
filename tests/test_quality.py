"""Each kind of data assertion finds a violation planted in made-up tables."""

from __future__ import annotations

from bazaar.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE, Rule, evaluate, orphan_values
from bazaar.plans.checks import warehouse_rules


def test_rule_inventory():
    rules = warehouse_rules()
    kinds = [r.check for r in rules]
    assert (len(rules), kinds.count(NOT_NULL), kinds.count(UNIQUE), kinds.count(RELATIONSHIPS)) == (112, 65, 22, 25)
    assert len({(r.model, r.column, r.check) for r in rules}) == 112


def test_checks_find_planted_violations(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    child = spark.createDataFrame([(1,), (3,), (None,), (3,)], "k int")
    rules = [Rule("parent", "k", NOT_NULL), Rule("parent", "v", NOT_NULL), Rule("parent", "k", UNIQUE),
             Rule("parent", "v", UNIQUE), Rule("child", "k", RELATIONSHIPS, "parent", "k")]
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.passed)
           for r in evaluate({"parent": parent, "child": child}, rules).collect()}
    assert got == {("parent", "k", "not_null"): (1, False), ("parent", "v", "not_null"): (0, True),
                   ("parent", "k", "unique"): (1, False), ("parent", "v", "unique"): (0, True),
                   ("child", "k", "relationships"): (2, False)}


def test_rules_share_the_shuffle_of_their_parents_values(spark):
    parent = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    children = {f"c{n}": spark.createDataFrame([("1",), (None,), *[("9",)] * n, ("8",)], "k string") for n in range(6)}
    rules = [(n + 10, Rule(name, "k", RELATIONSHIPS, "p", "k")) for n, name in enumerate(children)]
    orphans = orphan_values({"p": parent, **children}, rules)
    want = {(n + 10, "9", n) for n in range(1, 6)} | {(n + 10, "8", 1) for n in range(6)}
    assert {tuple(r) for r in orphans.collect()} == want and orphans.count() == len(want)
    assert orphans._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
