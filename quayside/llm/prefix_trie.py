"""A trie of conversations by their first turns: what is shared, and how much work sharing saves."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.sequences import carried, joined_on_skewed_key, placed
from quayside.llm.tables import stored

BLOCK = 4  # turns that are not cut further


class Trie(NamedTuple):
    """``nodes``: one row per distinct run of first turns. ``ends``: the node at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def _name(a, b) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _joined(x: Column, y: Column) -> Column:
    """The name of two runs of turns together. Names of single turns depend on their depth, so order counts."""
    return _name(*(x[half].bitwiseXOR(y[half]) for half in ("a", "b")))


def _root() -> Column:
    return _name(F.lit(0).cast("long"), F.lit(0).cast("long"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> Trie:
    """Build the trie of all conversations in ``turns(conv_id, turn, role, text)``.

    The height is cut in half again and again, down to ``block`` turns. The run of
    turns above each cut gets a name, so that the upper trie and the forests below
    all cuts are built at the same time. Sums over subtrees go the other way: each
    node counts for its smallest conversation, and the total below a cut is grafted
    onto every node above it on that conversation's path.

    ``nodes`` has ``node`` and ``parent`` (names of 128 bits; the root, without turns,
    has no parent), ``depth``, ``conv_id`` and ``parent_conv_id`` (the smallest
    conversation through the node and through its parent), ``n_convs``,
    ``n_children``, and over the node's subtree ``n_leaves`` and ``saved_chars``: the
    characters of each last text times the conversations that need not repeat it.

    Turns are ordered by number, NULL first, then by a hash of role and text; NULL
    role and text are empty, repeated rows are turns of their own, other columns
    are ignored. Rows without ``conv_id`` belong to no conversation. A
    conversation without turns ends at the root if ``conversations`` names it. Empty
    tables give empty results.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", _name(F.xxhash64(F.lit("a"), role, text), F.xxhash64(F.lit("b"), role, text)).alias("name"), F.length(text).cast("long").alias("chars"))
    ids = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))).select("conv_id")
    ids = ids.where("conv_id IS NOT NULL").distinct()

    paths, blocks = _paths(placed(rows, "name"), block)
    turn = paths.select("conv_id", F.explode("turns").alias("t")).select("conv_id", "t.*")
    nodes = stored(turn.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie_nodes")
    children = stored(nodes.groupBy("parent").agg(F.count("*").alias("size")), "trie_children")
    nodes = stored(nodes.join(children.select(F.col("parent").alias("node"), F.col("size").alias("n_children")), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie_nodes")
    nodes = stored(nodes.join(_subtree_sums(paths, nodes, blocks, block), "node"), "trie_nodes")

    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").crossJoin(
        nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
                                     F.coalesce(F.sum("saved_chars"), F.lit(0)).alias("saved_chars")))
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    nodes = nodes.select(columns).unionByName(top.select(
        _root().alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("depth"), *columns[3:]))
    nodes = stored(nodes, "trie_nodes")
    smallest = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = joined_on_skewed_key(nodes.where("parent IS NOT NULL"), smallest, "parent", children)
    nodes = below.unionByName(nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType)))

    last = paths.groupBy("conv_id").agg(F.max_by(F.element_at("turns", -1)["node"], "block").alias("node"))
    return Trie(nodes, ids.join(last, "conv_id", "left").withColumn("node", F.coalesce("node", _root())))


def _paths(rows: DataFrame, block: int) -> tuple[DataFrame, int]:
    """Per conversation and block its turns with their nodes, and the number of blocks of the longest one."""
    name = _name(F.xxhash64("place", "name.a"), F.xxhash64("place", "name.b")).alias("name")
    turns = F.sort_array(F.collect_list(F.struct("place", name, "chars")))
    parts = rows.groupBy("conv_id", F.floor((F.col("place") - 1) / block).alias("block")).agg(turns.alias("turns"))
    parts = stored(parts, "trie_turns")
    blocks = (parts.agg(F.max("block")).first()[0] or 0) + 1
    start = _root()
    if blocks > 1:
        whole = F.aggregate("turns", _root(), lambda name, t: _joined(name, t["name"]))
        cuts = carried(parts.select("conv_id", "block", whole.alias("value")), blocks, _joined, _root())
        parts = parts.join(cuts, ["conv_id", "block"], "left")
        start = F.coalesce("carry", start)
    parts = parts.withColumn("path", F.aggregate(
        "turns", F.array(start), lambda path, t: F.concat(path, F.array(_joined(F.element_at(path, -1), t["name"])))))
    steps = F.transform("turns", lambda t, i: F.struct(
        t["place"].alias("depth"), F.col("path")[i].alias("parent"), F.col("path")[i + 1].alias("node"), t["chars"].alias("chars")))
    return stored(parts.select("conv_id", "block", steps.alias("turns")), "trie_paths"), blocks


def _subtree_sums(paths: DataFrame, nodes: DataFrame, blocks: int, block: int) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_chars`` of its subtree."""
    def added(a: Column, b: Column) -> Column:
        return F.struct(*((a[c] + b[c]).alias(c) for c in ("n_leaves", "saved_chars")))

    leaf = (F.col("n_children") == 0).cast("long").alias("n_leaves")
    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars")
    own = (nodes.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block"))
           .agg(F.collect_list(F.struct("depth", F.struct(leaf, saved).alias("sums"))).alias("own")))
    nothing = F.struct(F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"))
    rows = paths.join(own, ["conv_id", "block"], "left").withColumn("own", F.coalesce("own", F.array().cast(own.schema["own"].dataType)))
    start = nothing
    if blocks > 1:
        rows = stored(rows, "trie_sums")
        whole = F.aggregate("own", nothing, lambda total, x: added(total, x["sums"]))
        rows = rows.join(carried(rows.select("conv_id", "block", whole.alias("value")), blocks, added, nothing, upward=True), ["conv_id", "block"], "left")
        start = F.coalesce("carry", nothing)
    below = F.transform("turns", lambda t: F.struct(t["node"].alias("node"), F.aggregate(
        F.filter("own", lambda x: x["depth"] >= t["depth"]), start, lambda total, x: added(total, x["sums"])).alias("sums")))
    return rows.select(F.explode(below).alias("t")).groupBy("t.node").agg(
        F.sum("t.sums.n_leaves").alias("n_leaves"), F.sum("t.sums.saved_chars").alias("saved_chars"))
