"""Households against hand-worked groups and a plain union-find."""

from __future__ import annotations

import random

from ledgerline.operators import connected_components, links_within_groups
from ledgerline.plans.households import customer_households


def _tables(spark, customers, links, addresses):
    return {
        "customer_account": spark.createDataFrame(customers, "customer_id bigint, customer_type string"),
        "customeraddress": spark.createDataFrame(links, "customer_id bigint, address_id bigint"),
        "address": spark.createDataFrame(
            addresses, "address_id bigint, address_line1 string, address_line2 string, city string, state_province_id bigint"
        ),
    }


def test_households_follow_chains_of_equal_addresses(spark):
    # Made-up customers and addresses.
    tables = _tables(
        spark,
        [(1, "I"), (2, "I"), (3, "I"), (4, "S"), (5, "I"), (6, "I"), (7, "i"), (8, "I"), (9, "I")],
        [(1, 10), (2, 11), (2, 12), (3, 13), (4, 10), (4, 14), (5, 14), (5, 14), (6, 15), (7, 10), (8, 15), (9, 16)],
        [
            (10, "12 Oak St", None, "Ayr", 1),
            (11, " 12  OAK\tst", "  ", "AYR ", 1),
            (12, "7 Elm Rd", "Unit 2", "Ayr", 1),
            (13, "7 elm rd", "unit 2", "ayr", 1),
            (14, "9 Ash Ln", None, "Ayr", 1),
            (15, " ", None, "Ayr", 1),
            (16, "12 Oak St", None, "Ayr", 2),
        ],
    )
    found = sorted(tuple(r) for r in customer_households(spark, tables).collect())
    assert found == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1), (6, 6, 1), (8, 8, 1), (9, 9, 1)]


def test_households_of_empty_tables(spark):
    assert customer_households(spark, _tables(spark, [], [], [])).collect() == []


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    chain = [(("chain", n), m) for n in range(60) for m in (n * 7, (n + 1) * 7)]  # a path of 61 members
    pairs = [(("random", rng.randrange(150)), rng.randrange(500, 900)) for _ in range(250)]
    crowd = [(("crowd", 0), m) for m in range(1000, 1400)]
    members = [(kind, n, m) for (kind, n), m in chain + pairs + crowd]
    links = links_within_groups(spark.createDataFrame(members, "kind string, n int, m bigint"), ["kind", "n"], "m")
    assert links.where("a >= 1000").count() < 2 * 400  # a crowd is tied together, not paired
    found = {r.id: r.component_id for r in connected_components(links).collect()}

    root = {m: m for *_, m in members}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    first = {}
    for kind, n, m in members:
        a, b = top(m), top(first.setdefault((kind, n), m))
        root[max(a, b)] = min(a, b)
    assert found == {m: top(m) for m in root if top(m) != m}
