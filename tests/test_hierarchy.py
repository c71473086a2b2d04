"""Ancestor paths, cycles and subtree totals against a plain walk of the parent links."""

from decimal import Decimal

from brute import ancestor_paths
from ledgerline.operators import hierarchy
from ledgerline.sources.ledger import read_table
from oracle import data_dir


def _links(categories):
    return {r.category_id: r.parent_category_id for r in categories.select("category_id", "parent_category_id").collect()}


def test_paths_and_cycles_match_walk(spark):
    categories = read_table(spark, data_dir("odd"), "ledger_categories")
    want = ancestor_paths(_links(categories))
    paths = hierarchy.category_paths(categories)
    got = {r.category_id: (list(r.path), r.end_reason, r.depth, r.top_category_id) for r in paths.collect()}
    assert set(got) == set(want)
    for cid, (path, reason) in want.items():
        assert got[cid] == (path, reason, len(path) - 1, path[-1]), cid
    cycles = {r.category_id: (r.cycle_id, r.cycle_length) for r in hierarchy.category_cycles(categories, paths).collect()}
    links = _links(categories)
    for cid in links:
        node, seen, on_loop = links[cid], [cid], False
        while node is not None and node in links and node not in seen:
            seen.append(node)
            node = links[node]
        on_loop = node == cid
        if on_loop:
            assert cycles[cid] == (min(seen), len(seen))
        else:
            assert cid not in cycles
    assert any(r == "cycle" for _, r in want.values())


def test_rollup_totals_match_walk(spark):
    path = data_dir("odd")
    categories = read_table(spark, path, "ledger_categories")
    transactions = read_table(spark, path, "ledger_transactions")
    walks = ancestor_paths(_links(categories))
    own, count = {}, {}
    for r in transactions.select("category_id", "amount").collect():
        own[r.category_id] = own.get(r.category_id, Decimal("0")) + (r.amount or Decimal("0"))
        count[r.category_id] = count.get(r.category_id, 0) + 1
    subtree, subcount = {}, {}
    for d, (p, _) in walks.items():
        for c in p:
            subtree[c] = subtree.get(c, Decimal("0")) + own.get(d, Decimal("0"))
            subcount[c] = subcount.get(c, 0) + count.get(d, 0)
    got = hierarchy.category_rollup_totals(categories, transactions).collect()
    assert len(got) == len(walks)
    for r in got:
        assert r.own_total == own.get(r.category_id, Decimal("0"))
        assert r.subtree_total == subtree.get(r.category_id, Decimal("0"))
        assert r.subtree_count == subcount.get(r.category_id, 0)


def test_long_chains_close_after_few_steps(spark):
    """A chain of 300 to a root, one of 300 into a loop of seven, one to a missing parent, and many under one root."""
    links = {i: i - 1 for i in range(2, 301)} | {1: None}
    links |= {1000 + i: 1000 + (i + 1) % 7 for i in range(7)} | {2000: 1003} | {2000 + i: 1999 + i for i in range(1, 300)}
    links |= {3001: 3000, 3002: 3001} | {4000 + i: 1 for i in range(200)}
    categories = spark.createDataFrame(list(links.items()), "category_id BIGINT, parent_category_id BIGINT")
    got = {r.category_id: (list(r.path), r.end_reason) for r in hierarchy.category_paths(categories).collect()}
    assert got == {k: (list(path), reason) for k, (path, reason) in ancestor_paths(links).items()}
    assert hierarchy.category_paths(categories.limit(0)).isEmpty()
