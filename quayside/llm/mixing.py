"""Sample documents so that token shares meet targets by source, language and topic."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import load, stored

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
ROUNDS_AT_ONCE = 5  # rounds of fitting whose result is stored together
CELLS_PER_TASK = 100_000  # a table with no more cells is fitted in one task, without shuffles

# Signs of a topic, tried in this order; texts without any are prose.
TOPICS = {
    "tables": r"\S \| \S+ \| ",
    "licences": r"(?i)licen[sc]ed? |copyright|all rights reserved",
    "contacts": r"[\w.+-]+@[\w-]+\.\w|\+?\d[\d ()-]{8,}\d",
}


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern occurs in the text, else ``prose``."""
    signs = (TOPICS if topics is None else topics).items()
    return F.coalesce(*(F.when(text.rlike(pattern), F.lit(name)) for name, pattern in signs), F.lit("prose"))


def word_count(text: Column) -> Column:
    """Words of a text, cut at spaces; at least 1."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")


def flattened_targets(cells: DataFrame, margin: str, power: float, fixed: dict[str, float] | None = None) -> DataFrame:
    """Target token shares of one margin: natural shares raised to ``power``, then scaled to 1.

    Values in ``fixed`` get the share given there, and the others divide what is left.
    """
    fixed = fixed or {}
    if min(fixed.values(), default=0) < 0 or sum(fixed.values()) > 1 + 1e-9:
        raise ValueError(f"target shares of {margin} must not be negative or exceed 1 in all")
    given = F.coalesce(*(F.when(F.col(margin) == v, F.lit(float(share))) for v, share in fixed.items()), F.lit(None).cast("double"))
    shares = (cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("raised"))
              .withColumn("given", given))
    taken, others = shares.agg(F.sum("given"), F.sum(F.when(F.col("given").isNull(), F.col("raised")))).first()
    left = max(0.0, 1 - (taken or 0.0)) / (others or 1.0)
    whole = (taken or 0.0) + left * (others or 0.0)  # under 1 where listed values are missing or the only ones
    return shares.select(margin, (F.coalesce("given", F.col("raised") * left) / F.lit(whole or 1.0)).alias("target"))


def raked(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, rounds: int = 50,
          size: float | None = None) -> DataFrame:
    """Iterative proportional fitting of ``cells(*margins, tokens)``: adds ``weight``, the fitted share of each cell.

    Every round scales the cells of each margin value to its target, margin by
    margin, until no sum is off by more than ``tolerance`` of its target. Targets
    that are still missed after so many ``rounds`` are reported in the log.

    With ``size``, ``weight`` is the number of tokens to draw, ``size`` in all and
    never more than the cell has: a cell that is used up counts with its tokens,
    and the others of its margins make up for it. Where the targets cannot be
    met with so many tokens, ``size`` falls by a twentieth every ten rounds.
    """
    drawn = F.col("weight") if size is None else F.least("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"{margin}_target"), margin)
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    missed, small = None, cells.limit(CELLS_PER_TASK + 1).count() <= CELLS_PER_TASK
    for done in range(ROUNDS_AT_ONCE, rounds + 1, ROUNDS_AT_ONCE):
        fitted = fitted.coalesce(1) if small else fitted
        for _ in range(ROUNDS_AT_ONCE):
            off = F.lit(0.0)
            for margin in targets:
                wanted = F.col(f"{margin}_target") * F.lit(1.0 if size is None else size)
                fitted = fitted.withColumn("scale", F.coalesce(F.try_divide(wanted, F.sum(drawn).over(Window.partitionBy(margin))), F.lit(1.0)))
                fitted = fitted.withColumn("weight", F.col("weight") * F.col("scale")).withColumn("off", F.greatest(off, F.abs(F.col("scale") - 1)))
                off = F.col("off")
        seen = Observation()
        fitted = stored(fitted.drop("scale").observe(seen, F.max("off").alias("off")), "mixing")
        missed = seen.get.get("off") or 0.0
        if missed <= tolerance:
            break
        if size is not None and done % 10 == 0:
            size *= 0.95
    if missed and missed > tolerance:
        log.warning("the targets are missed by up to %.2f%% after %d rounds", 100 * missed, rounds)
    return fitted.withColumn("weight", drawn).drop("off", *(f"{m}_target" for m in targets))


def lowered(cells: DataFrame, margin: str, limit: float) -> dict[str, float]:
    """Target shares for the values of ``margin`` that hold more than ``limit`` of all tokens: less, but at least half.

    At most ``1 / limit`` values can be so large.
    """
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") > limit * whole)
    large = {r[margin]: r.tokens / whole for r in sums.collect()}
    drawn = {value: max(limit, share / 2) for value, share in large.items()}
    kept = 1 - sum(large.values()) + sum(drawn.values())
    return {value: share / kept for value, share in drawn.items()}


def mixed_sample(docs: DataFrame, power: float = 0.9, seed: int = 0, topics: dict[str, str] | None = None,
                 whole: float = 0.0, targets: dict[str, dict[str, float]] | None = None,
                 limits: dict[str, float] | None = None) -> DataFrame:
    """Mark the documents of a sample whose token shares meet targets.

    Tokens are words cut at spaces. For each of source, language and topic, the
    target shares are the natural shares raised to ``power`` (1 keeps them, 0
    makes them equal), so a source that holds much of the corpus gives way to
    the others. ``targets`` sets shares outright, as in ``{"source": {"web":
    0.3}}``; values not listed divide the rest. ``limits``, as in ``{"source":
    0.25}``, lowers values that hold more than such a share of all tokens, by half at
    most. Iterative proportional fitting
    finds the token weight of every combination that meets all three. A document
    is drawn with its combination's weight per token, scaled so that the scarcest
    combination is kept whole. The draw is a hash of ``doc_id`` and ``seed``, so
    reruns agree.

    One rare combination can make that sample small. With ``whole``, the scarcest
    combinations, up to about this share of all tokens, may be used up, and
    others of the same source, language or topic are drawn more often in their
    place: a larger sample that meets the same targets. It is made smaller only
    as far as the targets need it.

    Needs ``doc_id``, ``text``, ``source`` and ``lang``; other columns are
    ignored. NULL source or language counts as a value of its own, written
    ``(none)``. Returns one row per input row: ``doc_id``, ``source``, ``lang``,
    ``topic``, ``tokens``, ``probability`` and ``selected``. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")),
        topic_of(text, topics).alias("topic"), word_count(text).alias("tokens")), "mixing")
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixing")
    given = {m: lowered(cells, m, limit) for m, limit in (limits or {}).items()} | (targets or {})
    shares = {m: flattened_targets(cells, m, power, given.get(m)) for m in MARGINS}
    rate = F.col("weight") / F.col("tokens")
    most = None
    if whole < 1:
        fitted = raked(cells, shares)
        most = fitted.where("tokens > 0").agg(F.percentile(rate, F.lit(1.0 - whole), F.col("tokens"))).first()[0]
    if whole >= 1 or whole and most:
        # No value of a margin can give more tokens than it has.
        room = [cells.groupBy(m).agg(F.sum("tokens").alias("sum")).join(t, m).agg(F.min(F.try_divide("sum", "target"))).first()[0]
                for m, t in shares.items()]
        size = min((r for r in [most and 1 / most, *room] if r), default=1.0)
        fitted, most = raked(cells, shares, 1e-3, size=size), 1.0
    rates = fitted.select(*MARGINS, F.least(rate / F.lit(most or 1.0), F.lit(1.0)).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(rates, list(MARGINS)).select(
        "doc_id", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("selected"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their chance to be drawn, and whether they are."""
    return mixed_sample(load(spark, root, "documents"))
