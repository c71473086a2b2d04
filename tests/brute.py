"""Straightforward single-machine versions of the ledger rules, used as references in tests."""

from __future__ import annotations

import math

import pandas as pd

VALUES = ("user_id", "category_id", "amount", "transaction_date", "description", "type")


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def reduce_stored(rows: list[dict]) -> dict:
    """One row per id: the latest updated_at, then the larger amount (None loses), then the
    smaller created_at, user_id, category_id, transaction_date, type and description, None last."""
    ordered = list(rows)
    for col in ("description", "type", "transaction_date", "category_id", "user_id", "created_at"):
        ordered.sort(key=lambda r, c=col: (r[c] is None, r[c] if r[c] is not None else 0))
    for col in ("amount", "updated_at"):
        ordered.sort(key=lambda r, c=col: (r[c] is not None, r[c] if r[c] is not None else 0), reverse=True)
    best = {}
    for r in ordered:
        best.setdefault(r["transaction_id"], dict(r))
    return best


def replay(stored: list[dict], feed: list[dict]):
    """Apply feed rows (deduplicated by seq) in seq order; returns (final table, audit rows)."""
    table = reduce_stored(stored)
    seen = {}
    for f in feed:
        seen.setdefault(f["seq"], f)
    audit = []
    for seq in sorted(seen):
        f = seen[seq]
        tid = f["transaction_id"]
        cur = table.get(tid)
        if f["op"] == "INSERT" and cur is None:
            row = {c: f[c] for c in VALUES}
            row.update(transaction_id=tid, created_at=f["changed_at"], updated_at=f["changed_at"])
            table[tid] = row
            audit.append((seq, tid, f["user_id"], "INSERT", None, f["amount"], None, f["category_id"]))
        elif f["op"] == "UPDATE" and cur is not None:
            changed = any(_none(cur[c]) != _none(f[c]) for c in VALUES)
            audit.append((seq, tid, f["user_id"], "UPDATE", cur["amount"], f["amount"], cur["category_id"],
                          f["category_id"]))
            new = dict(cur)
            new.update({c: f[c] for c in VALUES})
            if changed:
                new["updated_at"] = f["changed_at"]
            table[tid] = new
        elif f["op"] == "DELETE" and cur is not None:
            audit.append((seq, tid, cur["user_id"], "DELETE", cur["amount"], None, cur["category_id"], None))
            del table[tid]
    return table, audit


def ancestor_paths(links: dict) -> dict:
    """category -> (path, end_reason) following parent links until root, missing parent or repeat."""
    out = {}
    for start in links:
        path = [start]
        while True:
            parent = links[path[-1]]
            if parent is None:
                reason = "root"
                break
            if parent not in links:
                reason = "missing_parent"
                break
            if parent in path:
                reason = "cycle"
                break
            path.append(parent)
        out[start] = (path, reason)
    return out
