"""Accepting lines in order, where an accepted line can take a value from later ones or let its children in.

A line is refused if it claims a value that an earlier accepted line holds, or needs a line that was not
accepted before it. Refused lines hold nothing. Most lines claim what no other line claims and need
nothing; only the others are looked at. A few rounds settle groups in which very many lines claim one
value: the first line that nothing can hold back is accepted, and all that claim its values are refused.
What is left falls into small groups that are connected by claims and needs, each settled in line order
by one task, so that a chain of any length costs no further rounds.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.components import connected_components
from ledgerline.session import stored

ROUNDS = 2


def claims_of(rows: DataFrame, line: str, values: list[Column]) -> DataFrame:
    """(line, claim) for rows whose `values` equal those of another row; equal values have the same claim.

    Rows with a NULL among the values claim nothing.
    """
    names = [f"_v{i}" for i in range(len(values))]
    keyed = rows.select(F.col(line).alias("line"), *[v.alias(n) for v, n in zip(values, names)]).dropna(subset=names)
    shared = keyed.groupBy(*names).agg(F.min("line").alias("claim"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(shared, names).select("line", "claim")


def _resolved(waiting: DataFrame, refused: DataFrame) -> DataFrame:
    """Waiting lines with `lost` set if what they need was refused, and `needs` empty if it was accepted."""
    still = waiting.select(F.col("line").alias("needs"), F.lit(True).alias("_waits"))
    lost = refused.select(F.col("line").alias("needs"), F.lit(True).alias("_lost"))
    return waiting.join(still, "needs", "left").join(lost, "needs", "left").select(
        "line", F.when(F.col("_waits") | F.col("_lost"), F.col("needs")).alias("needs"), "claims",
        F.coalesce("_lost", F.lit(False)).alias("lost"))


def _group_settler():
    """A function of one connected group that goes through it in line order and returns the refused lines."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        taken, accepted, refused = set(), set(), []
        for line, needs, claims in rows.sort_values("line")[["line", "needs", "claims"]].itertuples(index=False):
            if (needs >= 0 and needs not in accepted) or not taken.isdisjoint(claims):
                refused.append(line)
            else:
                accepted.add(line)
                taken.update(claims)
        return pd.DataFrame({"line": pd.Series(refused, dtype="int64")})

    return settle  # Spark sends inner functions whole, so that workers need not have this package


def refused_lines(lines: DataFrame, claims: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Which of the `lines` (line, needs) are refused, given the claims (line, claim) that they make.

    Lines are distinct numbers of 0 or more and are taken in ascending order. `needs` names the line that
    must be accepted before, NULL for none; naming a later or unknown line refuses. Claims of other lines
    than the given ones are ignored. Returns one column, line.
    """
    claims = claims.join(lines.select("line"), "line", "left_semi")
    contested = claims.groupBy("claim").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    asked = claims.join(contested, "claim", "left_semi").groupBy("line").agg(F.collect_set("claim").alias("claims"))
    known = lines.select(F.col("line").alias("needs"), F.lit(True).alias("_known"))
    waiting = stored(lines.join(asked, "line", "left").where("needs IS NOT NULL OR claims IS NOT NULL").join(
        known, "needs", "left").select(
        "line", "needs", F.coalesce("claims", F.array().cast("array<bigint>")).alias("claims"),
        (F.col("needs").isNotNull() & (F.col("_known").isNull() | (F.col("needs") >= F.col("line")))).alias("lost")),
        "waiting")
    refused = [waiting.where("lost").select("line")]
    waiting = waiting.where("NOT lost").drop("lost")
    for _ in range(rounds):
        if waiting.isEmpty():
            return reduce(DataFrame.union, refused)
        state = stored(_resolved(waiting, reduce(DataFrame.union, refused)), "waiting")
        refused.append(state.where("lost").select("line"))
        state = state.where("NOT lost").drop("lost")
        wanted = state.select("line", "needs", F.explode("claims").alias("claim"))
        first = wanted.groupBy("claim").agg(F.min("line").alias("first"))
        late = wanted.join(first, "claim").where("line != first").select("line").distinct().withColumn("late", F.lit(True))
        state = stored(state.join(late, "line", "left").withColumn(
            "accepted", F.col("late").isNull() & F.col("needs").isNull()).drop("late"), "waiting")
        taken = state.where("accepted").select(F.explode("claims").alias("claim"))
        beaten = stored(state.where("NOT accepted").select("line", F.explode("claims").alias("claim")).join(
            taken, "claim", "left_semi").select("line").distinct(), "refused")
        refused.append(beaten)
        waiting = state.where("NOT accepted").drop("accepted").join(beaten, "line", "left_anti")
    state = stored(_resolved(waiting, reduce(DataFrame.union, refused)), "waiting")
    refused.append(state.where("lost").select("line"))
    state = state.where("NOT lost").drop("lost")
    if state.isEmpty():
        return reduce(DataFrame.union, refused)
    # Claims are nodes of their own, with negative numbers.
    links = state.select(F.col("line").alias("a"), F.explode(F.array_append(
        F.transform("claims", lambda c: -1 - c), F.coalesce("needs", "line"))).alias("b"))
    groups = connected_components(links).select(F.col("node").alias("line"), "component")
    rows = state.join(groups, "line").select(
        "component", "line", F.coalesce("needs", F.lit(-1).cast("bigint")).alias("needs"), "claims")
    refused.append(stored(rows.groupBy("component").applyInPandas(_group_settler(), "line bigint"), "refused"))
    return reduce(DataFrame.union, refused)


def holders(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    """(claim, holder): the accepted line (column line) that holds each contested claim."""
    return claims.join(accepted.select("line"), "line", "left_semi").groupBy("claim").agg(F.min("line").alias("holder"))


def beaten_by_holder(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    """Distinct lines that claim what an earlier accepted line holds, whether they were up for acceptance or not."""
    return claims.join(holders(claims, accepted), "claim").where("line > holder").select("line").distinct()
