"""Repair the structure of conversations: the cheapest edits that make user and assistant take turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.sequences import carried, joined_on_skewed_key, placed
from quayside.llm.tables import stored

BLOCK = 256  # turns whose signature is one string
BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn costs nothing

# States of the turn order: at the start, after a system turn, after a user turn, after an assistant turn.
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
FILLED = (2, 2, 3, 2)                 # the state after the user or assistant turn that is due
ENDING = ("", "IJ", "J", "")          # turns still to insert when no rows are left
ENDING_COSTS = tuple(INSERT * len(e) for e in ENDING)
NEVER = 1 << 40


class Repair(NamedTuple):
    """``audits``: one row per conversation. ``turns``: what is left after the edits, with what was added."""

    audits: DataFrame
    turns: DataFrame


class Node(NamedTuple):
    """A suffix of signatures: from each state, the cost of the rest, and the first edit of the best repair."""

    costs: tuple[int, ...]
    edits: tuple[tuple[str, int], ...]


def _before(symbol: str, rest: Node) -> Node:
    """The suffix that starts with ``symbol`` and goes on with ``rest``."""
    keep, extra = KEPT.get(symbol.lower(), (None,) * 4), TRUNCATED if symbol.isupper() else 0
    options = []
    for state, filled in enumerate(FILLED):
        ways = {("D", state): DELETE + rest.costs[state]}
        if symbol != "d":
            if keep[state] is not None:
                ways["K", keep[state]] = extra + rest.costs[keep[state]]
            ways["R" if filled == 2 else "S", filled] = REROLE + extra + rest.costs[filled]
        options.append(ways)
    least = [min(ways.values()) for ways in options]
    costs = tuple(min(least[s], INSERT + least[FILLED[s]], 2 * INSERT + least[FILLED[FILLED[s]]]) for s in range(4))
    edits = []
    for state, filled in enumerate(FILLED):
        ways = options[state] | {("I" if filled == 2 else "J", filled): INSERT + costs[filled]}
        # Letters are in the order in which equally cheap repairs are preferred.
        edits.append(min((way for way, cost in ways.items() if cost == costs[state]), key=lambda way: way[0].translate(_SHOWN)))
    return Node(costs, tuple(edits))


_SHOWN = str.maketrans("JS", "IR")


def _read(nodes: list[Node], state: int) -> tuple[str, int, int]:
    """The best edits from ``state`` over the whole suffix, their cost, and the state after them."""
    at, letters, cost = len(nodes) - 1, [], nodes[-1].costs[state]
    while at:
        letter, state = nodes[at].edits[state]
        letters.append(letter)
        at -= letter not in "IJ"
    return "".join(letters), cost - nodes[0].costs[state], state


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best edits per signature. Keys come sorted, so that equal suffixes follow each other and are worked out once."""
    nodes, before, goal = [], "", None
    for batch in batches:
        found = []
        for key in batch.column(0).to_pylist():
            aim, signature = key.split(":")
            if aim != goal:
                nodes, before, goal = [Node(tuple(map(int, aim.split(","))), ())], "", aim
            shared = 0
            while shared < min(len(before), len(signature)) and before[shared] == signature[shared]:
                shared += 1
            del nodes[shared + 1:]
            for symbol in signature[shared:]:
                nodes.append(_before(symbol, nodes[-1]))
            before = signature
            edits, costs, ends = zip(*(_read(nodes, state) for state in range(4)))
            found.append({"key": key, "edits": edits, "costs": costs, "ends": ends})
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("key", pa.string()), ("edits", pa.list_(pa.string())), ("costs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]))


@lru_cache(maxsize=1 << 14)
def _crossing(signature: str) -> list[int]:
    """What it costs to come from each state before a block to each state after it (4 by 4, row by row)."""
    columns = []
    for end in range(4):
        node = Node(tuple(0 if s == end else NEVER for s in range(4)), ())
        for symbol in signature:
            node = _before(symbol, node)
        columns.append(node.costs)
    return [min(columns[end][start], NEVER) for start in range(4) for end in range(4)]


def _then(a: Column, b: Column) -> Column:
    """Costs of crossing two blocks, one after the other."""
    return F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.array_min(F.transform(
        F.sequence(F.lit(0), F.lit(3)), lambda k: F.least(a[i - i % 4 + k] + b[k * 4 + i % 4], F.lit(NEVER)))))


def repaired(turns: DataFrame, block: int = BLOCK) -> Repair:
    """Audit and repair the conversations in ``turns(conv_id, turn, role, text)``.

    A turn is blank (no text but white space), a duplicate (role and text stood
    earlier in the conversation) or truncated (the text doesn't end in ``.``, ``!`` or
    ``?``); the first that holds counts. A good conversation is empty, or has an
    optional system turn and then one or more pairs of a user and an assistant
    turn; the first letter of a role decides. To get there, a turn is kept (K, free),
    given the role that is due (R, costs 3), deleted (D, 4; a must for blank and
    duplicate turns), or an empty turn is inserted (I, 3). A truncated turn that
    stays costs 3. Of the cheapest repairs, the one whose letters sort first is taken.

    Only each turn's role and fault matter, so every conversation is a short string.
    The strings are read from the end: equal endings are one node of an automaton,
    where the cost of the rest and the best next edit are worked out once for each
    state of the turn order, for all conversations together. Conversations of
    more than ``block`` turns are cut; costs and states pass from block to block.

    ``audits`` has ``conv_id``, ``gaps`` (missing turn numbers between the least and
    the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring
    roles that may not follow each other), ``cost`` and ``audit`` (the letters).
    ``turns`` has ``conv_id``, ``at`` (its order), ``edit``, ``role`` and ``text``. Turns
    are ordered by number (NULL first), then role and text. NULL role and text are
    empty, so that such turns are blank. Rows without ``conv_id`` are left out, other
    columns are ignored, and empty tables give empty results.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = stored(placed(turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text), "role", "text"), "repair_turns")

    ending = F.rtrim("text", F.lit(BLANKS))
    facts = rows.select("conv_id", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), (ending == "").alias("blank"),
                        (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("cut"),
                        F.xxhash64(F.lit("a"), "role", "text").alias("a"), F.xxhash64(F.lit("b"), "role", "text").alias("b"))
    first = facts.groupBy("conv_id", "a", "b").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    facts = facts.join(first, ["conv_id", "place"], "left")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    symbol = (F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("cut"), F.upper(letter)).otherwise(letter))
    series = F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol"), "initial")))
    parts = facts.groupBy("conv_id", F.floor((F.col("place") - 1) / block).alias("block")).agg(series.alias("series"))
    parts = stored(parts.select("conv_id", "block", F.array_join("series.symbol", "").alias("symbols"), F.array_join("series.initial", "").alias("initials")),
                   "repair_blocks")

    blocks = (parts.agg(F.max("block")).first()[0] or 0) + 1
    backwards = F.translate(F.reverse("symbols"), "b", "d")
    goal = F.array(*map(F.lit, ENDING_COSTS)).cast("array<bigint>")
    if blocks > 1:
        @F.arrow_udf("array<bigint>")
        def crossing(signatures: pa.Array) -> pa.Array:
            return pa.array([_crossing(s) for s in signatures.to_pylist()], pa.list_(pa.int64()))

        ends = F.array(*(F.lit(c) for c in ENDING_COSTS for _ in range(4))).cast("array<bigint>")
        rest = carried(parts.select("conv_id", "block", crossing(backwards).alias("value")), blocks, _then, ends, upward=True)
        parts = parts.join(rest, ["conv_id", "block"], "left")
        goal = F.when(F.col("carry").isNotNull(), F.array(*(F.col("carry")[4 * s] for s in range(4)))).otherwise(goal)
    goal = F.transform(goal, lambda c: c - F.array_min(goal))
    parts = stored(parts.select("conv_id", "block", "symbols", "initials", F.concat(F.array_join(goal, ","), F.lit(":"), backwards).alias("key")), "repair_keys")
    keys = stored(parts.groupBy("key").agg(F.count("*").alias("size")), "repair_keys")
    best = stored(keys.select("key").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        _repairs, "key string, edits array<string>, costs array<bigint>, ends array<bigint>"), "repair_automaton")
    parts = joined_on_skewed_key(parts, best, "key", keys)
    state = F.lit(0)
    if blocks > 1:
        parts = stored(parts, "repair_states")
        states = carried(parts.select("conv_id", "block", F.col("ends").alias("value")), blocks,
                         lambda a, b: F.transform(a, lambda s: b[s.cast("int")]), F.array(*[F.lit(0)] * 4).cast("array<bigint>"))
        parts = parts.join(states, ["conv_id", "block"], "left")
        state = F.coalesce(F.col("carry")[0], F.lit(0)).cast("int")
    parts = stored(parts.select("conv_id", "block", "symbols", "initials", *(F.col(c)[state].alias(c) for c in ("edits", "costs", "ends"))), "repair_edits")

    audits = stored(_audits(rows, parts), "repair_audits")
    steps = parts.select("conv_id", F.posexplode(F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS]"), F.lit(0))).alias("i", "steps"),
                         (F.col("block") * block + F.col("i") + 1).alias("place"))
    added = audits.where("ending != ''").select("conv_id", F.col("ending").alias("steps"), (F.col("size") + 1).alias("place"))
    left = (steps.select("conv_id", "steps", "place").unionByName(added).join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
            .select("conv_id", "place", "role", "text", F.posexplode(F.split("steps", "")).alias("i", "edit")).where("edit NOT IN ('D', '')"))
    due = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").isin("I", "R"), "user").otherwise("assistant")
    kept = F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text"))
    return Repair(audits.drop("ending", "size"), left.select(
        "conv_id", F.struct("place", "i").alias("at"), F.translate("edit", "JS", "IR").alias("edit"), due.alias("role"), kept.alias("text")))


def _audits(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Faults, cost and edits of whole conversations, with the turns to add at the end."""
    def faults(pattern: str) -> Column:
        return F.sum(F.regexp_count("symbols", F.lit(pattern))).cast("long")

    numbers = rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    series = F.sort_array(F.collect_list(F.struct("block", "edits", "initials", "ends")))
    whole = parts.groupBy("conv_id").agg(
        faults("b").alias("blank"), faults("d").alias("duplicate"), faults("[SUAX]").alias("truncated"),
        F.sum(F.length("symbols")).alias("size"), F.sum("costs").alias("cost"), series.alias("series"))
    legal = F.regexp_count(F.array_join("series.initials", ""), F.lit("(?=su|ua|au)"))
    end = F.element_at("series", -1)["ends"].cast("int")
    whole = whole.withColumn("ending", F.array(*map(F.lit, ENDING))[end]).withColumn("illegal", F.col("size") - 1 - legal)
    audit = F.translate(F.concat(F.array_join("series.edits", ""), "ending"), "JS", "IR")
    return whole.join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", (F.col("cost") + INSERT * F.length("ending")).alias("cost"),
        audit.alias("audit"), "ending", "size")
