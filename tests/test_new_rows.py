"""New accounts and categories against a plain loop over the lines."""

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import acceptance, new_rows
from ledgerline.sources import schemas
from ledgerline.sources.ledger import load_ledger, read_table
from oracle import data_dir

DAY = dt.datetime(2026, 7, 1)


def fold(text):
    """Without case and accents, for the letters that the tables hold."""
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def loop(lines, claims):
    """Plain acceptance in order: lines {line: needs}, claims {line: set of values}."""
    taken, accepted = set(), set()
    for line in sorted(lines):
        needs = lines[line]
        if (needs is None or needs in accepted) and not taken & claims.get(line, set()):
            accepted.add(line)
            taken |= claims.get(line, set())
    return set(lines) - accepted


@pytest.mark.parametrize("rounds", [0, 2])
def test_refused_lines_equal_a_loop(spark, rounds):
    rng = random.Random(4)
    lines, claims = {}, {}
    for i in range(400):  # random conflicts and parents, some of them later or unknown lines
        lines[i] = rng.choice([None, None, rng.randrange(420)])
        claims[i] = {rng.randrange(300) for _ in range(rng.randrange(3))}
    for i in range(1000, 2000):  # each line shares a value with the one before and one with the next
        lines[i], claims[i] = None, {i, i + 1}
    for i in range(3000, 4000):  # every line needs the one before
        lines[i] = i - 1 if i > 3000 else None
    for i in range(5000, 5500):  # one value that very many claim
        lines[i], claims[i] = None, {7_000, 8_000 + i // 3}
    got = acceptance.refused_lines(
        spark.createDataFrame(list(lines.items()), "line bigint, needs bigint"),
        spark.createDataFrame([(i, c) for i, cs in claims.items() for c in cs], "line bigint, claim bigint"), rounds)
    got = [r.line for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == loop(lines, claims)


def plain_users(lines, users):
    names, mails = {fold(u["username"]) for u in users}, {fold(u["email"]) for u in users}
    next_id, out = max((u["user_id"] for u in users), default=0), {}
    for line in sorted({r["line_id"]: r for r in lines}.values(), key=lambda r: r["line_id"]):
        name, mail, full = line["username"], line["email"], line["full_name"]
        reasons = []
        if None in (name, mail, full):
            reasons.append("required")
        if len(name or "") > 50 or len(mail or "") > 100 or len(full or "") > 100:
            reasons.append("length")
        if mail is not None and ("@" not in mail or "." not in mail[mail.index("@"):]):
            reasons.append("email")
        if name is not None and fold(name) in names:
            reasons.append("username_taken")
        if mail is not None and fold(mail) in mails:
            reasons.append("email_taken")
        if not reasons:
            next_id += 1
            names.add(fold(name))
            mails.add(fold(mail))
        out[line["line_id"]] = (reasons, None if reasons else next_id)
    return out


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_new_users_equal_a_loop_over_the_lines(spark, scale):
    lines, users = read_table(spark, data_dir(scale), "new_users"), load_ledger(spark, data_dir(scale)).users
    top = users.agg(F.max("user_id")).first()[0]
    got = {r.line_id: (r.reasons, r.user_id) for r in new_rows.tag_new_users(lines, users, top).collect()}
    assert got == plain_users(rows(lines), rows(users))


def plain_categories(lines, users, categories):
    owners, stored = {u["user_id"] for u in users}, {c["category_id"] for c in categories}
    keys = {(c["user_id"], (c["type"] or "").lower(), fold(c["name"])) for c in categories}
    next_id, out = max(stored, default=0), {}
    for line in sorted({r["line_id"]: r for r in lines if r["op"] == "INSERT"}.values(), key=lambda r: r["line_id"]):
        owner, name, kind, parent = line["user_id"], line["name"], line["type"], line["parent_line_id"]
        key, reasons = (owner, (kind or "").lower(), fold(name)), []
        if None in (owner, name, kind):
            reasons.append("required")
        if len(name or "") > 50 or len(line["description"] or "") > 255:
            reasons.append("length")
        if kind is not None and kind.lower() not in schemas.TXN_TYPES:
            reasons.append("enum")
        if owner is not None and owner not in owners:
            reasons.append("user_fk")
        if parent is not None and parent == line["line_id"]:
            reasons.append("self_parent")
        elif parent is not None and (parent not in out or out[parent][0]):
            reasons.append("parent_fk")
        elif parent is None and line["parent_category_id"] is not None and line["parent_category_id"] not in stored:
            reasons.append("parent_fk")
        if None not in (owner, name, kind) and key in keys:
            reasons.append("unique")
        if not reasons:
            next_id += 1
            keys.add(key)
            parent_id = out[parent][1] if parent is not None else line["parent_category_id"]
            out[line["line_id"]] = (reasons, next_id, parent_id, kind.lower())
        else:
            out[line["line_id"]] = (reasons, None, None, None)
    return out


def check_categories(spark, lines, ledger):
    top = ledger.categories.agg(F.max("category_id")).first()[0]
    tagged = new_rows.tag_new_categories(lines, ledger.users, ledger.categories, top)
    got = {r.line_id: (r.reasons, r.category_id, r.new_parent_id, r.new_type) for r in tagged.collect()}
    assert got == plain_categories(rows(lines), rows(ledger.users), rows(ledger.categories))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_new_categories_equal_a_loop_over_the_lines(spark, scale):
    check_categories(spark, read_table(spark, data_dir(scale), "category_changes"), load_ledger(spark, data_dir(scale)))


def test_a_deep_chain_of_new_categories(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    # Made-up categories, each the parent of the next; the branch below a repeated name is refused.
    made = [(i, DAY, "INSERT", None, 1, f"level {i if i != 700 else 5}", None, "expense", None, i - 1 if i else None, None)
            for i in range(1000)]
    check_categories(spark, spark.createDataFrame(made, schemas.CATEGORY_CHANGES), ledger)
