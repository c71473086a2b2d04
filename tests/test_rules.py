"""Quarantine, purge decisions and landing validation against row-by-row versions of the rules."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from ledgerline.operators import changes, landing, quality
from ledgerline.sources.ledger import frame_from_rows, load_ledger, read_table
from oracle import data_dir


def test_quarantine_reasons(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    users = {r.user_id for r in ledger.users.collect()}
    cats = {r.category_id: r.type for r in ledger.categories.collect()}
    rows = ledger.transactions.collect()
    copies = Counter(r.transaction_id for r in rows)
    want = Counter()
    for r in rows:
        reasons = []
        if r.category_id is None or r.amount is None or r.transaction_date is None or r.type is None:
            reasons.append("required")
        if r.type is not None and r.type.lower() not in ("income", "expense"):
            reasons.append("enum")
        if r.amount is not None and r.amount <= 0:
            reasons.append("positive")
        if r.description is not None and len(r.description) > 255:
            reasons.append("length")
        if copies[r.transaction_id] > 1:
            reasons.append("duplicate_id")
        if r.user_id is not None and r.user_id not in users:
            reasons.append("user_fk")
        if r.category_id is not None and r.category_id not in cats:
            reasons.append("category_fk")
        if r.type is not None and r.category_id in cats and cats[r.category_id] is not None \
                and r.type.lower() != cats[r.category_id].lower():
            reasons.append("type_match")
        want[(r.transaction_id, r.amount, "rejected" if reasons else "accepted", tuple(reasons))] += 1
    tagged = quality.tag_transactions(ledger).collect()
    got = Counter((r.transaction_id, r.amount, r.status, tuple(r.reasons)) for r in tagged)
    assert got == want
    assert sum(got.values()) == len(rows)


def test_purge_decisions(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    used = {r.category_id for r in ledger.transactions.select("category_id").collect()}
    parents = {r.parent_category_id for r in ledger.categories.collect() if r.parent_category_id != r.category_id}
    for r in changes.purge_inactive_categories(ledger.categories, ledger.transactions).collect():
        want = [x for x, hit in (("transactions", r.category_id in used), ("categories", r.category_id in parents)) if hit]
        assert list(r.blocked_by) == want
        assert r.status == ("blocked" if want else "deletable")
    inactive = [r for r in ledger.categories.collect() if r.is_active is False]
    assert changes.purge_inactive_categories(ledger.categories, ledger.transactions).count() == len(inactive)
    owners = {r.user_id for r in ledger.categories.collect()}
    booked = {r.user_id for r in ledger.transactions.collect()}
    logged = {r.user_id for r in ledger.audit.collect()}
    result = changes.purge_inactive_users(ledger.users, ledger.categories, ledger.transactions, ledger.audit)
    for r in result.collect():
        want = [x for x, s in (("categories", owners), ("transactions", booked), ("transaction_audit_log", logged))
                if r.user_id in s]
        assert list(r.blocked_by) == want


def _line(line_id, amount, date, type_text, user=1, category=7, description="ok"):
    received = dt.datetime(2026, 7, 5, 8, 0, 0)
    return (line_id, "f.csv", line_id + 1, received, user, category, amount, date, description, type_text)


def test_landing_rules_on_odd_lines(spark):
    # A made-up account and categories for the test.
    t0 = dt.datetime(2020, 1, 1)
    users = frame_from_rows(spark, "ledger_users", [(1, "a", "a@b.c", "A", t0, None, True)])
    categories = frame_from_rows(spark, "ledger_categories", [
        (7, 1, "Food", None, "expense", None, t0, True), (8, 1, "Pay", None, "income", None, t0, True),
        (9, 1, "Move", None, "transfer", None, t0, True),
    ])
    cases = {
        # Made-up export lines, one per rule and edge.
        1: (_line(1, "1234.56", "2026-07-03 14:22:05", "expense"), []),
        2: (_line(2, " 12.5 ", " 2026-07-03 ", " Expense "), []),
        3: (_line(3, "1,234.00", "2026-07-03", "expense"), ["amount_format"]),
        4: (_line(4, "-4.00", "2026-07-03", "expense"), ["positive"]),
        5: (_line(5, "0", "2026-02-30", "expense"), ["positive", "date_format"]),
        6: (_line(6, "10000000000", "2026-07-03 25:00:00", "expense"), ["amount_format", "date_format"]),
        7: (_line(7, "9999999999.99", None, "income"), ["type_match"]),
        8: (_line(8, "5", "03/07/2026", "transfer"), ["date_format", "type_value", "type_match"]),
        9: (_line(9, "N/A", "2026", None, user=None, category=99), ["user_fk", "category_fk", "amount_format",
                                                                      "date_format", "type_value"]),
        10: (_line(10, "", "2026-00-10", "expense", description="x" * 256), ["amount_format", "date_format", "length"]),
        11: (_line(11, "7.10", "2026-07-03", "expense", category=9), ["type_match"]),
        12: (_line(12, None, "2026-07-03 23:59:59", "income", user=2, category=8), ["user_fk", "amount_format"]),
    }
    lines = frame_from_rows(spark, "transaction_landing", [c[0] for c in cases.values()])
    tagged = {r.line_id: r for r in landing.tag_landing(lines, users, categories).collect()}
    for line_id, (_, reasons) in cases.items():
        assert list(tagged[line_id].reasons) == reasons, line_id
    assert tagged[2].amount == Decimal("12.50") and tagged[2].type == "expense"
    assert tagged[7].transaction_date == dt.datetime(2026, 7, 5, 8, 0, 0)
    assert tagged[1].transaction_date == dt.datetime(2026, 7, 3, 14, 22, 5)


def test_ingest_ids_follow_line_order(spark):
    path = data_dir("sf0.01")
    ledger = load_ledger(spark, path)
    lines = read_table(spark, path, "transaction_landing")
    out = landing.ingest_landing(lines, ledger.users, ledger.categories, 1000).collect()
    assert len(out) == lines.select("line_id").distinct().count()
    accepted = sorted((r.line_id, r.transaction_id) for r in out if r.status == "accepted")
    assert [t for _, t in accepted] == list(range(1001, 1001 + len(accepted)))
    assert all(r.transaction_id is None and r.amount is None for r in out if r.status == "rejected")


def _fold(text):
    import unicodedata

    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).casefold()


def test_unique_ignores_case_and_accents(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    want = set()
    specs = [("users", ledger.users, "username", [], "user_id"), ("users", ledger.users, "email", [], "user_id"),
             ("categories", ledger.categories, "name", ["user_id", "type"], "category_id")]
    for table, df, col, exact, id_col in specs:
        groups = {}
        for r in df.collect():
            if r[col] is not None:
                groups.setdefault((_fold(r[col]),) + tuple(r[e] for e in exact), []).append(r[id_col])
        want |= {(table, i, col) for ids in groups.values() if len(ids) > 1 for i in ids}
    got = {(r.table_name, r.row_id, r.column_name) for r in quality.check_unique(ledger).collect()}
    assert got == want and got


def test_landing_types_against_python_parsing(spark):
    import re

    lines = read_table(spark, data_dir("odd"), "transaction_landing")

    def amount_bad(s):
        m = re.fullmatch(r"[+-]?([0-9]+)(\.[0-9]{1,2})?", s)
        return m is None or int(m.group(1)) >= 10 ** 10

    def date_bad(s):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
                try:
                    dt.datetime.strptime(s, fmt)
                    return False
                except ValueError:
                    continue
        return True

    want = set()
    for r in lines.collect():
        if r.amount_text is not None and amount_bad(r.amount_text.strip()):
            want.add((r.line_id, "amount_text"))
        if r.date_text is not None and date_bad(r.date_text.strip()):
            want.add((r.line_id, "date_text"))
        if r.description is not None and len(r.description.strip()) > 255:
            want.add((r.line_id, "description"))
    got = {(r.line_id, r.column_name) for r in quality.check_landing_types(lines).collect()}
    assert got == want and got


def test_landing_tags_against_python_rules(spark):
    import re

    path = data_dir("odd")
    ledger = load_ledger(spark, path)
    lines = read_table(spark, path, "transaction_landing")
    users = {r.user_id for r in ledger.users.collect()}
    cats = {r.category_id: r.type for r in ledger.categories.collect()}

    def real_datetime(s):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
                try:
                    return dt.datetime.strptime(s, fmt)
                except ValueError:
                    pass
        return None

    want = Counter()
    for r in lines.collect():
        reasons = []
        if r.user_id is None or r.user_id not in users:
            reasons.append("user_fk")
        if r.category_id is None or r.category_id not in cats:
            reasons.append("category_fk")
        amount_text = r.amount_text.strip() if r.amount_text is not None else None
        m = re.fullmatch(r"[+-]?([0-9]+)(\.[0-9]{1,2})?", amount_text) if amount_text is not None else None
        if m is None or int(m.group(1)) >= 10 ** 10:
            reasons.append("amount_format")
        elif Decimal(amount_text) <= 0:
            reasons.append("positive")
        if r.date_text is not None and real_datetime(r.date_text.strip()) is None:
            reasons.append("date_format")
        kind = r.type_text.strip().lower() if r.type_text is not None else None
        if kind not in ("income", "expense"):
            reasons.append("type_value")
        if kind is not None and r.category_id in cats and cats[r.category_id] is not None and kind != cats[r.category_id].lower():
            reasons.append("type_match")
        if r.description is not None and len(r.description.strip()) > 255:
            reasons.append("length")
        want[(r.line_id, tuple(reasons))] += 1
    got = Counter((r.line_id, tuple(r.reasons)) for r in landing.tag_landing(lines, ledger.users,
                                                                             ledger.categories).collect())
    assert got == want
