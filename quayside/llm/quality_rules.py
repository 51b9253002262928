"""Rules on simple counts per text, and robust outliers among texts of the same language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import load, stored
from quayside.operators.common import broadcast_if_small

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RUN = 8                 # words in a row that count as repeated when they stand twice in a text
MIN_WORDS = 20
MAX_REPEATED = 0.3      # share of words in repeated runs
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

CORE = 0.75             # share of a group's texts that the estimate is made from
MIN_GROUP = 100         # texts below which a group's own estimate would be too loose
# Least standard deviation of each statistic: counts that are nearly always 0 vary by this much at least.
FLOORS = {"length": 0.2, "word_length": 0.05, "symbols": 0.04, "lines": 0.3, "repeats": 0.15}
WIDENED = 1.41          # covariance of normal data over that of its innermost 75%, in five dimensions
SETTLED = 0.01          # fall of the determinant's logarithm below which a step changes nothing
MAX_DISTANCE = 6.5


def _windows(words: Column, apart: int) -> Column:
    """Hashes of neighbours ``apart`` places from each other; empty if there are none."""
    rest = F.greatest(F.size(words) - apart, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, apart + 1, rest), lambda a, b: F.xxhash64(a, b))


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS``, over each whole text.

    Words are runs without white space: their number, their characters, the
    characters of ``#*$%&|<>``, lines with a word that equal an earlier line, and
    words in runs of eight that stand more than once in the text. NULL is an
    empty text; all counts are then 0. Columns with these names, and ``hashes_``
    and ``lines_``, are replaced.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    bare = F.trim(content, F.lit(BLANKS))
    lines = F.filter(F.split(content, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    hashes = F.transform(F.split(bare, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))
    out = docs.drop(*COUNTS).withColumn("hashes_", F.when(bare == "", F.array().cast("array<bigint>")).otherwise(hashes)).withColumns({
        "n_words": F.size("hashes_").cast("long"),
        "word_chars": F.length(F.translate(content, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long"),
        "lines_": lines})
    out = out.withColumn("n_dup_lines", (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"))
    for apart in (1, 2, 4):
        out = out.withColumn("hashes_", _windows(F.col("hashes_"), apart))
    repeated = F.size(F.array_distinct("hashes_")) < F.size("hashes_")
    order = F.when(repeated, F.sort_array(F.transform("hashes_", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    out = out.withColumn("hashes_", order)
    size = F.greatest(F.size("hashes_") - 1, F.lit(0))
    twice = F.zip_with(F.slice("hashes_", 1, size), F.slice("hashes_", 2, size), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    out = out.withColumn("hashes_", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twice)))))
    steps = F.zip_with("hashes_", F.slice("hashes_", 2, F.greatest(F.size("hashes_"), F.lit(0))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(RUN)), F.lit(RUN)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes_", "lines_")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(MAX_REPEATED * 100))


def _statistics() -> dict[str, Column]:
    """Counts brought to scales on which ordinary texts lie evenly around their middle."""
    def share(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return {"length": F.log1p("n_words"), "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
            "symbols": share("n_symbols", "word_chars"), "lines": F.log1p("n_dup_lines"), "repeats": share("n_repeat_words", "n_words")}


def judged(docs: DataFrame) -> DataFrame:
    """Which documents to keep, by fixed rules and by comparison with others of the same language and source.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    Returns ``doc_id``, the columns of ``COUNTS``, ``base_failed`` (fewer than 20 words,
    or over 30% of them in repeated runs), ``distance`` and ``kept``.

    For each language and source the centre and spread of five statistics are
    estimated from the three quarters of texts that lie closest together (the
    minimum covariance determinant), so that bad texts don't make themselves look
    normal, even many of them. Starting from medians and quartiles, the nearest
    texts give the next estimate until the determinant stops falling. A text more
    than ``MAX_DISTANCE`` (Mahalanobis) from the centre is not kept.

    Sources with fewer than ``MIN_GROUP`` texts of a language are taken together, and
    languages that are still short of it too. NULL is a language or source like any
    other. Texts that fail the fixed rules take no part in the estimates and have
    no distance. Repeated rows count each; an empty table gives an empty result.
    """
    own = F.to_json(F.array(F.col("lang").cast("string"), F.col("source").cast("string")))
    rows = counted(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), own.alias("own"), "text"))
    rows = rows.select("doc_id", "lang", "own", *COUNTS, base_failed().alias("base_failed"), *(c.alias(n) for n, c in _statistics().items()))
    rows = stored(rows, "text_counts")
    groups = stored(_groups(rows.where("NOT base_failed")), "text_groups")
    good = rows.where("NOT base_failed").join(broadcast_if_small(groups), "own")
    estimate = _least_determinant(good.select("group", *FLOORS))
    far = _distances(good, estimate).withColumn("distance", F.sqrt("distance"))
    columns = ["doc_id", *COUNTS, "base_failed"]
    return far.select(*columns, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept")).unionByName(
        rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def _groups(rows: DataFrame) -> DataFrame:
    """``own`` (language and source) to ``group``: itself if large enough, else its language or all that are left."""
    sizes = rows.groupBy("own", F.coalesce("lang", F.lit("")).alias("lang")).agg(F.count("*").alias("size"))
    small = F.col("size") < MIN_GROUP
    rest = sizes.where(small).groupBy("lang").agg(F.sum("size").alias("rest"))
    group = F.when(~small, F.col("own")).when(F.col("rest") >= MIN_GROUP, F.to_json(F.array("lang"))).otherwise("[]")
    return sizes.join(rest, "lang", "left").select("own", group.alias("group"))


def _least_determinant(rows: DataFrame) -> DataFrame:
    """Per group the centre (``m_``), the Cholesky factor of the covariance (``l_``) and the logarithm of its determinant."""
    names = list(FLOORS)
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names))
    spread = {(a, b): F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) if a == b else F.lit(0.0) for i, a in enumerate(names) for b in names[:i + 1]}
    estimate = stored(_factored(quartiles.select("group", *(F.col(n)[1].alias(f"m_{n}") for n in names),
                                                 *(c.alias(f"c_{a}_{b}") for (a, b), c in spread.items()))), "text_estimates")
    fall = None
    while fall is None or fall > SETTLED:
        near = _distances(rows, estimate)
        reach = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 10000).alias("reach"))
        core = near.join(broadcast_if_small(reach, bounded_by=estimate), "group").where("distance <= reach")
        moments = core.groupBy("group").agg(*(F.avg(n).alias(f"m_{n}") for n in names),
                                            *((F.covar_pop(a, b) * WIDENED).alias(f"c_{a}_{b}") for a, b in spread))
        better = stored(_factored(moments), "text_estimates")
        # The first step only replaces the quartiles, which are no estimate of the same kind.
        change = better.join(estimate.select("group", F.col("determinant").alias("old")), "group").agg(F.max(F.col("old") - F.col("determinant")))
        fall = float("inf") if fall is None else change.first()[0] or 0.0
        if fall > 0:
            estimate = better
    return estimate


def _factored(moments: DataFrame) -> DataFrame:
    """Replace covariances ``c_a_b`` by their Cholesky factor ``l_a_b``; no statistic varies less than its floor."""
    names, out = list(FLOORS), moments
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            value = F.col(f"c_{a}_{b}")
            for k in names[:j]:
                value = value - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            out = out.withColumn(f"l_{a}_{b}", F.sqrt(value + FLOORS[a] ** 2) if a == b else value / F.col(f"l_{b}_{b}"))
    determinant = sum((2 * F.log(f"l_{n}_{n}") for n in names), F.lit(0.0))
    return out.withColumn("determinant", determinant).drop(*(c for c in out.columns if c.startswith("c_")))


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the square of their distance from the centre of their group."""
    names = list(FLOORS)
    out = rows.join(broadcast_if_small(estimate), "group")
    for i, a in enumerate(names):
        value = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            value = value - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", value / F.col(f"l_{a}_{a}"))
    return out.select(*rows.columns, sum((F.pow(f"z_{n}", 2) for n in names), F.lit(0.0)).alias("distance"))


def kept_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(load(spark, root, "documents"))
