"""Conversations as training text, from trees of replies.

Messages point to the message they answer, so one opening can lead to many endings. Each
path from a root to a leaf is a branch. Branches are ranked by the mean score of their
messages, and each chosen one is written as one conversation. Ancestors are found by
self-joins that double their reach each round, so a chain of a million messages takes
twenty rounds. Only ids and scores take part in them; texts are joined at the end.

The template marks turns by ``<|role|>`` and ``<|/turn|>``. Where a text itself holds
``<|``, a backslash goes between the two characters (and one more where backslashes stand
there already), so a text can't forge a mark and `read_turns` gets it back unchanged. Roles are
percent-encoded.

A null text or role is empty. A message whose parent is missing is a root. Messages that
answer each other in a circle, and those below them, have no root and are on no branch.
Rows with a null message id are dropped, since nothing can point to them; of rows with equal ids one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivrlake.session import checkpoint_dir

END_OF_TURN = "<|/turn|>\n"


def chain_replies(turns: DataFrame, conversation: str = "conv_id", order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """Linear conversations as reply trees: every row answers the one before it.

    Rows with equal order keep one by role and text; every row counts, also repeated ones.
    """
    place = F.row_number().over(Window.partitionBy(conversation).orderBy(*order, "role", "text"))
    return turns.withColumn("_place", place).select(
        F.col(conversation).alias("tree"), F.col("_place").cast("long").alias("message"),
        F.when(F.col("_place") > 1, F.col("_place") - 1).cast("long").alias("parent"), "role", "text", F.lit(0.0).alias("score"),
    )


def best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Messages on the chosen branches: tree, leaf, rank, distance from the leaf, and message.

    ``messages`` has tree, message, parent and score. ``per_tree`` branches are taken of
    each tree, or all if it is None; ties go to the smaller leaf.
    """
    checkpoint_dir(messages.sparkSession)
    nodes = messages.where("message is not null").groupBy("tree", "message").agg(
        F.min(F.struct("parent", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("_m")
    ).select("tree", "message", "_m.*").checkpoint()
    same = F.col("a.tree").eqNullSafe(F.col("b.tree"))
    parents = nodes.alias("a").join(nodes.alias("b"), same & (F.col("a.parent") == F.col("b.message")))
    # hops[k]: each message with the one 2^k above it, and the scores of the messages passed.
    hops = [parents.select("a.tree", "a.message", F.col("a.parent").alias("above"), "a.score").checkpoint()]
    counts = [hops[0].count()]
    while counts[-1]:
        hop = hops[-1]
        longer = hop.alias("a").join(hop.alias("b"), same & (F.col("a.above") == F.col("b.message"))).select(
            "a.tree", "a.message", "b.above", (F.col("a.score") + F.col("b.score")).alias("score")
        ).checkpoint()
        hops.append(longer)
        counts.append(longer.count())
        if counts[-1] == counts[-2]:
            break  # only circles are left: in a tree each round loses messages

    answered = hops[0].select("tree", F.col("above").alias("message"))
    leaves = nodes.alias("a").join(answered.alias("b"), same & (F.col("a.message") == F.col("b.message")), "left_anti")
    # Walk up from each leaf by ever shorter hops: every message above it is met once.
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("distance"))
    for k in range(len(hops) - 1, -1, -1):
        up = paths.alias("a").join(hops[k].alias("b"), same & (F.col("a.message") == F.col("b.message")))
        paths = paths.unionByName(up.select("a.tree", "a.leaf", F.col("b.above").alias("message"), (F.col("distance") + 2**k).alias("distance"))).checkpoint()
    scored = paths.alias("a").join(nodes.alias("b"), same & (F.col("a.message") == F.col("b.message"))).select("a.*", "b.score", "b.parent")
    branches = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    if counts[-1]:
        circle = hops[-1].select("tree", F.col("message").alias("leaf"))
        branches = branches.alias("a").join(circle.alias("b"), same & (F.col("a.leaf") == F.col("b.leaf")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = branches.withColumn("rank", rank).where(F.col("rank") <= per_tree if per_tree else F.lit(True))
    return paths.alias("a").join(chosen.alias("b"), same & (F.col("a.leaf") == F.col("b.leaf"))).select("a.*", "b.rank")


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_branches(messages: DataFrame, per_tree: int | None = 1, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per chosen branch: tree, leaf, rank, ``formatted`` and ``loss_spans``.

    A loss span covers the text of one message by a role in ``learn``: code points of
    ``formatted``, end exclusive.
    """
    places = best_branches(messages, per_tree)
    unique = messages.where("message is not null").groupBy("tree", "message").agg(
        F.min(F.struct("parent", "score", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("_m")
    ).select("tree", "message", "_m.role", "_m.text")
    same = F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.message") == F.col("b.message"))
    rows = places.alias("a").join(unique.alias("b"), same).select("a.*", "b.role", "b.text")
    rows = rows.withColumn("head", F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))).withColumn("body", _escaped(F.col("text")))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END_OF_TURN)))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance"))
    end = F.sum(F.length("piece")).over(so_far) - len(END_OF_TURN)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("body"))
    turn = F.struct((-F.col("distance")).alias("at"), "piece", "start", "end", F.col("role").isin(*learn).alias("learn"))
    turns = F.sort_array(F.collect_list(turn))
    return rows.groupBy("tree", "leaf", "rank").agg(turns.alias("_turns")).select(
        "tree", "leaf", "rank", F.array_join("_turns.piece", "").alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["end"])).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|/turn\|>\n", -1)

    def turn(piece: Column) -> Column:
        head = F.instr(piece, "|>\n")
        return F.struct(
            F.url_decode(F.substr(piece, F.lit(3), head - 3)).alias("role"),
            _unescaped(F.substr(piece, head + 3, F.length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, one after the other, as they were written."""
    parts = F.transform(spans, lambda s: _unescaped(F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return F.array_join(parts, "")
