"""Choosing branches of reply trees and formatting each as one conversation, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up every control string: one backslash more between each '<' and '|'."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line break, so its own line breaks are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def branches(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """(tree, branch, id, depth) for the messages on the best root-to-leaf paths of every tree.

    `messages` has tree, id, parent and score. A self-join lets every message point twice as far up as
    before, adding up scores on the way, until all reach their root. Leaves are ranked by the sum of
    scores on their path, ties by the smaller leaf id; the pointers kept from each join then give the
    messages above the chosen leaves. The number of joins grows with the logarithm of the depth.
    """
    nodes = messages.where(F.col("id").isNotNull()).groupBy("tree", "id").agg(
        F.min("parent").alias("parent"), F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.col("id").alias("up"))
    state = stored(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "id", "up", F.lit(1).cast("bigint").alias("depth"), F.col("score").cast("double").alias("total")), "jumps")
    rooted, jumps, before = state.where(F.col("up").isNull()), [], None
    parents = state.select("tree", F.col("up").alias("id")).where(F.col("id").isNotNull()).distinct()
    waiting = state.where(F.col("up").isNotNull())
    while (left := waiting.count()) not in (0, before):  # unchanged: what is left leads into loops
        before = left
        jumps.append(waiting.select("tree", "id", "up"))
        above = rooted.union(waiting).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
            F.col("total").alias("extra"))
        state = stored(waiting.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("extra")).alias("total")), "jumps")
        rooted, waiting = rooted.union(state.where(F.col("up").isNull())), state.where(F.col("up").isNotNull())
    best = Window.partitionBy("tree").orderBy(F.col("total").desc(), "id")
    path = rooted.join(parents, ["tree", "id"], "left_anti").withColumn("branch", F.row_number().over(best)).where(
        F.col("branch") <= max_branches).select("tree", "branch", "id")
    path = stored(path, "paths")
    for jump in reversed(jumps):
        above = path.join(jump, ["tree", "id"]).select("tree", "branch", "up")
        path = stored(path.union(above), "paths")
    return path.join(rooted.select("tree", "id", "depth"), ["tree", "id"])


def format_conversations(messages: DataFrame, tree_col: str = "conv_id", id_col: str = "message_id",
                         parent_col: str = "parent_id", score_col: str = "score", role_col: str = "role",
                         text_col: str = "text", max_branches: int = 1) -> DataFrame:
    """One row for each chosen branch: (tree, branch, formatted, segments).

    Every turn is written as the start mark, its role, a line break, its text, the end mark and a line
    break. Marks inside roles and texts are escaped, which `read_conversation` undoes. `segments` are
    the pieces `formatted` consists of, each with `loss`, true for the texts of assistant turns.

    A null role or text is empty. A parent that the tree does not hold makes a message a root; of a
    tree with several roots the best path over all of them comes first. Messages without an id, and
    those that descend from a loop of parents, are on no path. Rows that repeat an id are one node of
    the tree; all of them are written, in the order of role and text.
    """
    rows = messages.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                           F.col(score_col).alias("score"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chosen = branches(rows.select("tree", "id", "parent", "score"), max_branches)
    turns = rows.select("tree", "id", "role", "text").join(chosen, ["tree", "id"]).groupBy("tree", "branch").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(f"{TURN_END}\n"), F.lit(False)))))
    return turns.select(F.col("tree").alias(tree_col), "branch", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.char_length(part) - F.char_length(role) - 1
        text = F.substring(part, F.char_length(role) + 2, rest - len(TURN_END) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def loss_text(segments: Column) -> Column:
    """All text that is learned from, with nothing between its pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame, tree_col: str = "conv_id") -> DataFrame:
    """Lengths and SHA-256 digests of formatted conversations, read back from their text."""
    read = conversations.withColumn("turns", read_conversation(F.col("formatted"))).withColumn(
        "learned", loss_text(F.col("segments")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        tree_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
