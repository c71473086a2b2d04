"""Category updates, migration and refresh against plain loops over the rows."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from ledgerline.operators import category_updates, migration, summaries
from ledgerline.plans import ledger_jobs, maintenance
from ledgerline.plans.ledger_jobs import open_ledger
from ledgerline.sources import schemas
from ledgerline.sources.ledger import load_ledger, read_table
from ledgerline.sources.store import VersionedStore
from oracle import data_dir
from test_new_rows import DAY, fold, rows


def name_of(row):
    return row["user_id"], (row["type"] or "").lower(), fold(row["name"])


def plain_updates(lines, categories):
    state, out = {c["category_id"]: dict(c) for c in categories}, {}
    for line in sorted({r["line_id"]: r for r in lines if r["op"] == "UPDATE"}.values(), key=lambda r: r["line_id"]):
        current, kind, reasons = state.get(line["category_id"]), line["type"], []
        if current is None:
            out[line["line_id"]] = ("unmatched", [])
            continue
        if None in (line["name"], kind, line["is_active"]):
            reasons.append("required")
        if len(line["name"] or "") > 50 or len(line["description"] or "") > 255:
            reasons.append("length")
        if kind is not None and kind.lower() not in schemas.TXN_TYPES:
            reasons.append("enum")
        if line["parent_category_id"] == line["category_id"]:
            reasons.append("self_parent")
        elif line["parent_category_id"] is not None and line["parent_category_id"] not in state:
            reasons.append("parent_fk")
        key = name_of({**line, "user_id": current["user_id"]})
        if line["name"] is not None and kind is not None and any(
                c["category_id"] != line["category_id"] and c["user_id"] == current["user_id"] and name_of(c) == key
                for c in state.values()):
            reasons.append("unique")
        if not reasons:
            current.update({c: line[c] for c in ("name", "description", "parent_category_id", "is_active")}, type=kind.lower())
        out[line["line_id"]] = ("rejected" if reasons else "applied", reasons)
    return out, state


def check_updates(lines, categories):
    tagged = category_updates.tag_category_updates(lines, categories)
    want, state = plain_updates(rows(lines), rows(categories))
    assert {r.line_id: (r.status, r.reasons) for r in tagged.collect()} == want
    assert {r["category_id"]: r for r in rows(category_updates.updated_categories(categories, tagged))} == state


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_category_updates_equal_a_loop(spark, scale):
    check_updates(read_table(spark, data_dir(scale), "category_changes"), load_ledger(spark, data_dir(scale)).categories)


def test_names_that_are_freed_and_taken_over_and_over(spark):
    rng = random.Random(1)
    # Made-up categories of one busy owner, who renames them again and again among few names.
    categories = [(i, 1, f"Name {i}", None, "expense", None, DAY, True) for i in range(1, 13)]
    lines = [(i, DAY, "UPDATE", rng.randrange(1, 14), None, f"näme {rng.randrange(1, 25)}", None,
              rng.choice(["expense", "Expense", "income"]), rng.choice([None, 1, 99]), None, True) for i in range(300)]
    check_updates(spark.createDataFrame(lines, schemas.CATEGORY_CHANGES),
                  spark.createDataFrame(categories, schemas.CATEGORIES))


def plain_migration(users, categories, transactions):
    out, names, mails, kept = {}, set(), set(), set()
    for u in sorted(users, key=lambda r: r["user_id"]):
        reasons = ["required"] * any(u[c] is None for c in schemas.REQUIRED["users"])
        reasons += ["length"] * any(len(u[c] or "") > n for c, n in schemas.LENGTH_LIMITS["users"].items())
        mail = u["email"]
        reasons += ["email"] * (mail is not None and ("@" not in mail or "." not in mail[mail.index("@"):]))
        if fold(u["username"]) in names or (mail is not None and fold(mail) in mails):
            reasons.append("unique")
        if not reasons:
            names.add(fold(u["username"]))
            mails.add(fold(mail))
            kept.add(u["user_id"])
        out["users", u["user_id"]] = reasons
    taken, own = set(), {}
    for c in sorted(categories, key=lambda r: r["category_id"]):
        reasons = ["required"] * any(c[x] is None for x in schemas.REQUIRED["categories"])
        reasons += ["length"] * any(len(c[x] or "") > n for x, n in schemas.LENGTH_LIMITS["categories"].items())
        reasons += ["enum"] * (c["type"] is not None and c["type"].lower() not in schemas.TXN_TYPES)
        reasons += ["self_parent"] * (c["parent_category_id"] == c["category_id"])
        reasons += ["user_fk"] * (c["user_id"] is not None and c["user_id"] not in kept)
        key = c["user_id"], c["type"], fold(c["name"])
        if None not in key and key in taken:
            reasons.append("unique")
        if not reasons:
            taken.add(key)
        own[c["category_id"]] = reasons
    parents = {c["category_id"]: c["parent_category_id"] for c in categories}
    lost, changed = set(), True
    while changed:
        found = {c for c, p in parents.items() if p is not None and p != c and (p not in own or own[p] or p in lost)}
        changed, lost = found != lost, found
    for c, reasons in own.items():
        out["categories", c] = reasons + ["parent_fk"] * (c in lost)
    kinds = {c["category_id"]: c["type"].lower() for c in categories if not out["categories", c["category_id"]]}
    for i, t in brute.reduce_stored(transactions).items():
        kind = t["type"] and t["type"].lower()
        reasons = ["required"] * any(t[x] is None for x in schemas.REQUIRED["transactions"])
        reasons += ["length"] * (len(t["description"] or "") > 255)
        reasons += ["enum"] * (kind is not None and kind not in schemas.TXN_TYPES)
        reasons += ["positive"] * (t["amount"] is not None and t["amount"] <= 0)
        reasons += ["user_fk"] * (t["user_id"] is not None and t["user_id"] not in kept)
        category = t["category_id"]
        reasons += ["category_fk"] * (category is not None and category not in kinds)
        reasons += ["type_match"] * (category in kinds and kind is not None and kinds[category] != kind)
        out["transactions", i] = reasons
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_migration_equals_a_plain_fixpoint(spark, scratch, scale):
    ledger = load_ledger(spark, data_dir(scale))
    got = maintenance.migrate_ledger(spark, data_dir(scale), scratch).collect()
    want = plain_migration(rows(ledger.users), rows(ledger.categories), rows(ledger.transactions))
    assert len(got) == len(want) and {(r.table_name, r.row_id): r.reasons for r in got} == want
    migrated = VersionedStore(spark, scratch).latest()
    for name in ("users", "categories", "transactions"):
        assert migrated.read(name).count() == sum(1 for (table, _), reasons in want.items() if table == name and not reasons)


def test_bad_ancestors_at_any_depth(spark):
    nodes = [(i, i - 1 if i else None, i == 0) for i in range(300)]  # all below a bad root
    nodes += [(1000 + i, 1000 + (i + 1) % 5, False) for i in range(5)] + [(1100, 1000, False)]  # a good loop
    nodes += [(2000 + i, 2000 + (i + 1) % 7, i == 3) for i in range(7)] + [(3000, 9999, False), (3001, 3000, False)]
    got = {r.id for r in migration.with_bad_ancestors(spark.createDataFrame(nodes, "id bigint, parent bigint, bad boolean")).collect()}
    assert got == set(range(1, 300)) | set(range(2000, 2007)) | {3000, 3001}


def test_refresh_resumes_after_any_stage_and_gives_no_id_twice(spark, scratch, monkeypatch):
    path = data_dir("sf0.01")
    whole = rows(maintenance.refresh_ledger(spark, path, f"{scratch}/whole"))
    stages = dict(maintenance.REFRESH_STAGES)
    for name in ("update_categories", "ingest_landing_transactions"):
        def fail(*args):
            raise RuntimeError("stopped")

        monkeypatch.setitem(maintenance.REFRESH_STAGES, name, fail)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.refresh_ledger(spark, path, f"{scratch}/parts")
        monkeypatch.setitem(maintenance.REFRESH_STAGES, name, stages[name])
    resumed = maintenance.refresh_ledger(spark, path, f"{scratch}/parts")
    key = lambda r: (r["user_id"], r["year"] or 0, r["month"] or 0)
    assert sorted(rows(resumed), key=key) == sorted(whole, key=key)
    store = VersionedStore(spark, f"{scratch}/parts")
    before = store.latest()
    assert before.meta["stages"] == list(stages)
    maintenance.refresh_ledger(spark, path, f"{scratch}/parts")
    assert store.latest().version == before.version
    ledger = open_ledger(store)
    feed_ids = read_table(spark, path, "transaction_feed").where("op = 'INSERT'").select("transaction_id").distinct()
    landed = ledger.transactions.join(store.latest().read("landing_results").where("status = 'accepted'").select(
        "transaction_id"), "transaction_id", "left_semi")
    assert landed.count() > 0 and landed.join(feed_ids, "transaction_id", "left_semi").isEmpty()
    assert ledger.transactions.groupBy("transaction_id").count().where("count > 1").isEmpty()


def test_a_month_of_one_type_without_amounts_has_no_total(spark):
    ledger = load_ledger(spark, data_dir("sf0.001")).replace(
        users=spark.createDataFrame([(1, "a", None, None, None, None, True)], schemas.USERS),
        transactions=spark.createDataFrame([(1, 1, 5, None, DAY, None, "income", DAY, DAY)], schemas.TRANSACTIONS))
    row = summaries.monthly_summary(ledger).first()
    assert (row.total_income, row.total_expense, row.net_balance, row.income_categories_count) == (None, 0, None, 1)
