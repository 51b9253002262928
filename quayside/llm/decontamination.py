"""Find benchmark items inside documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import load, stored
from quayside.operators.common import broadcast_if_small

WINDOW = 5
COVERED = 0.8        # share of an item's windows that marks a document
SHORTEST = 3         # tokens of the shortest items that are looked for
VERBATIM = 16        # or so many windows, for long items quoted in part
REACH = 4 * WINDOW   # tokens between two matches of one passage, where words were added or left out
UNITS = ("mm cm m km kg g mg lb lbs oz l ml s ms min h hr hours minutes seconds days weeks years "
         "percent dollars euros cents usd eur gbp miles feet inches meters metres litres liters").split()

# A capital after a lower-case letter, digit or comma and a space starts a name; at a sentence start it may be one.
_NAME_AT = r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;:] )"
_START_AT = r"(?=\p{Lu}\p{Ll})(?<![\p{L}\x01])"
# Letters of scripts that put spaces between words; of others, such as Chinese and Thai, each letter is a word.
_SPACED = r"[\x00-\u0DFF\u0F00-\u0FFF\u10A0-\u177F\u1800-\u2FFF\uA000-\uF8FF\uFB00-\uFFFF&&\p{L}]"
# Groups repeat with *+, which never goes back: with a plain * thousands of names in a row overflow the thread's stack.
_WORD = rf"{_SPACED}+|\p{{N}}+(?:[.,]\p{{N}}+)*+|%|\p{{L}}"
_TOKEN = rf"\x02?{_SPACED}+|\x01\p{{L}}+(?: \x01\p{{L}}+)*+|{_WORD}"


def _tokens(text: Column) -> Column:
    """Lower-cased tokens; names begin with ``\\x01``, capitalised words at a sentence start with ``\\x02``."""
    marked = F.regexp_replace(F.regexp_replace(text, _NAME_AT, "\x01"), _START_AT, "\x02")
    return F.regexp_extract_all(F.lower(marked), F.lit(_TOKEN), F.lit(0))


def _template(token: Column) -> Column:
    """A token's typed placeholder, or the word itself."""
    head = F.substring(token, 1, 1)
    return (F.when(head == "\x01", F.lit("<name>")).when(head == "\x02", F.substring(token, 2, 1 << 30))
            .when(head.between("0", "9"), F.lit("<number>")).when((head == "%") | token.isin(UNITS), F.lit("<unit>"))
            .otherwise(token))


def template_windows(rows: DataFrame, key: str, size: int = WINDOW) -> DataFrame:
    """``(key, at, window, plain, t0, t1, ...)``: each run of ``size`` template tokens as a hash, and the tokens themselves.

    A run with a capitalised word at a sentence start comes twice: with the word
    itself (``plain``), and with a name in its place. A run of placeholders only is
    hashed with its values. Texts with fewer tokens, and NULL texts, have no window.
    """
    def shifted(column: str, letter: str) -> list[Column]:
        return [F.slice(column, i + 1, F.greatest(F.size(column) - i, F.lit(0))).alias(f"{letter}{i}") for i in range(size)]

    slots = [F.xxhash64(F.lit(slot)) for slot in ("<name>", "<number>", "<unit>")]
    # Placeholders alone say nothing about a text: then the values behind them must agree too.
    values = F.coalesce(F.when(reduce(and_, (F.col(f"w.v{i}").isNotNull() for i in range(size))),
                               F.xxhash64(*(F.col(f"w.v{i}") for i in range(size)))), F.lit(0).cast("long"))
    plain = F.xxhash64("values", *(F.col(f"w.h{i}") for i in range(size)))
    named = F.xxhash64("values", *(F.when(F.col(f"w.t{i}").startswith("\x02"), F.xxhash64(F.lit("<name>"))).otherwise(F.col(f"w.h{i}"))
                                   for i in range(size)))
    tokens = [f"t{i}" for i in range(size)]
    return (rows.select(key, _tokens(F.col("text")).alias("tokens"))
            .select(key, "tokens", F.transform("tokens", lambda x: F.xxhash64(_template(x))).alias("hashes"))
            .select(key, "tokens", "hashes", F.zip_with("tokens", "hashes", lambda x, h: F.when(
                h.isin(slots) | x.startswith("\x02"), F.xxhash64(_bare(x)))).alias("values"))
            .select(key, F.posexplode(F.arrays_zip(*shifted("hashes", "h"), *shifted("values", "v"), *shifted("tokens", "t"))).alias("at", "w"))
            .where(F.col(f"w.h{size - 1}").isNotNull()).select(key, "at", "w", values.alias("values"))
            .select(key, "at", plain.alias("first"), *(F.col(f"w.{t}") for t in tokens),
                    F.explode(F.when(plain == named, F.array(plain)).otherwise(F.array(plain, named))).alias("window"))
            .select(key, "at", "window", (F.col("window") == F.col("first")).alias("plain"), *tokens))


def _bare(token: Column) -> Column:
    return F.translate(token, "\x01\x02", "")


def _slots(tokens: list[str]) -> Column:
    """The words behind a window's placeholders and at sentence starts, empty where the template keeps the word."""
    return F.array(*(F.when(_template(F.col(t)).startswith("<") | F.col(t).startswith("\x02"), _bare(F.col(t))).otherwise(F.lit(""))
                     for t in tokens))


def _longest_chain(matches: Column) -> Column:
    """``(n, at, item_at, slots)`` of the longest chain in ``matches(at, item_at, slots)``, which are sorted.

    Along a chain, both places rise by at most ``REACH`` from match to match, and
    each slot value of the item stands for one value of the document.
    """
    chain = "struct<n:int,at:int,item_at:int,slots:array<struct<asked:string,given:string>>>"

    def clash(a: Column, b: Column) -> Column:
        return F.exists(a, lambda x: F.exists(b, lambda y: (x["asked"] == y["asked"]) & (x["given"] != y["given"])))

    def extended(state: Column, match: Column) -> Column:
        before = F.array_max(F.filter(state["open"], lambda c: (
            (c["at"] < match["at"]) & (c["item_at"] < match["item_at"]) & (match["item_at"] - c["item_at"] <= REACH)
            & ~clash(match["slots"], c["slots"]))))
        grown = F.transform(F.array(before), lambda c: F.struct(
            (F.coalesce(c["n"], F.lit(0)) + 1).alias("n"), match["at"].alias("at"), match["item_at"].alias("item_at"),
            F.coalesce(F.array_union(c["slots"], match["slots"]), match["slots"]).alias("slots")).cast(chain))
        near = F.filter(state["open"], lambda c: match["at"] - c["at"] <= REACH)
        return F.transform(grown, lambda c: F.struct(
            F.when(state["best"]["n"] >= c["n"], state["best"]).otherwise(c).alias("best"),
            F.concat(near, F.array(c)).alias("open")).cast(f"struct<best:{chain},open:array<{chain}>>"))[0]

    start = F.struct(F.lit(None).cast(chain).alias("best"), F.array().cast(f"array<{chain}>").alias("open"))
    return F.aggregate(matches, start.cast(f"struct<best:{chain},open:array<{chain}>>"), extended, lambda state: state["best"])


def _short_items(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """Pairs of a document and an item too short for a window, whose words the document holds in a row."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    short = (benchmark.where(F.size(_tokens(F.col("text"))).between(0, size - 1)).select("item_id", words.alias("words"))
             .where(F.size("words") >= SHORTEST).distinct())
    lengths = sorted(r[0] for r in short.select(F.size("words")).distinct().collect())

    def runs(length: int) -> Column:
        last = F.size("words") - length
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                             lambda i: F.xxhash64(F.slice("words", i + 1, length)))).otherwise(F.array())

    every = F.concat(*(runs(n) for n in lengths)) if lengths else F.array().cast("array<bigint>")
    asked = broadcast_if_small(short.select("item_id", F.xxhash64("words").alias("run")))
    held = docs.select("doc_id", words.alias("words")) if lengths else docs.select("doc_id", F.array().alias("words")).limit(0)
    return (held.select("doc_id", F.explode(F.array_distinct(every)).alias("run")).join(asked, "run")
            .select("doc_id", "item_id", F.lit(1).cast("long").alias("matched"), F.lit(1).cast("long").alias("windows"),
                    F.lit(False).alias("reworded")).distinct())


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, covered: float = COVERED,
                 verbatim: int = VERBATIM) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, word for word or with other slot values.

    Texts become templates: numbers, units and names turn into typed placeholders
    (a name of several words into one), other words are lower-cased, punctuation
    goes. A capitalised word at a sentence start matches as itself or as a name.
    Windows of ``size`` template tokens are hash-joined. Matches count along one
    alignment of item and document, or along a chain of them in the order of both
    texts, where words were added or left out; and only if each slot value of the
    item stands for one value of the document throughout. A pair is reported when
    ``covered`` of the item's windows match so, or ``verbatim`` windows. In scripts
    without spaces, such as Chinese, every character is a token.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Items of fewer than ``size`` tokens count as
    one window and match word for word only; those of fewer than three are too
    common to mean anything and match nothing. So do numbers, names and units in a row
    (a price table) unless they are the same. Repeated rows count once. Returns
    ``doc_id``, ``item_id``, ``matched``, ``windows`` (of the item) and
    ``reworded`` (whether slot values differ). Without a match, or with an empty
    table, the result is empty.
    """
    items = stored(template_windows(benchmark.select("item_id", "text").distinct(), "item_id", size), "decontamination")
    tokens = [f"t{i}" for i in range(size)]
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    asked = broadcast_if_small(items.select("item_id", F.col("at").alias("item_at"), "window",
                                            F.col("plain").alias("item_plain"), _slots(tokens).alias("asked")))
    found = stored(template_windows(docs.select("doc_id", "text"), "doc_id", size).join(asked, "window")
                   .select("doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), "asked",
                           F.array(*(_bare(F.col(t)) for t in tokens)).alias("given"),
                           (F.col("plain") & F.col("item_plain")).alias("plain")), "decontamination")
    pair, place = ["doc_id", "item_id"], ["doc_id", "item_id", "shift"]
    enough = (F.col("matched") >= F.col("windows") * covered) | (F.col("matched") >= verbatim)
    values = (found.where(F.col("plain") & F.exists("asked", lambda x: x != ""))
              .select(*place, F.inline(F.arrays_zip("asked", "given"))).where("asked != ''"))
    slots = (values.groupBy(*place, "asked").agg(F.min("given").alias("low"), F.max("given").alias("high"))
             .groupBy(*place).agg(F.max(F.col("low") != F.col("high")).alias("clash"),
                                  F.max(F.col("low") != F.col("asked")).alias("reworded")))
    runs = found.where("plain").groupBy(*place).agg(F.countDistinct("item_at").alias("matched"))
    aligned = stored(runs.join(slots, place, "left").where(~F.coalesce("clash", F.lit(False)))
                     .join(sizes, "item_id").where(enough).groupBy(*pair)
                     .agg(F.max("matched").alias("matched"), F.max("windows").alias("windows"),
                          F.min(F.coalesce("reworded", F.lit(False))).alias("reworded")), "decontamination")

    # An alignment whose slots clash is another text of the same make, also as part of a chain.
    likely = (found.groupBy(*pair).agg(F.countDistinct("item_at").alias("matched")).join(sizes, "item_id").where(enough)
              .join(aligned, pair, "left_anti").select(*pair, "windows"))
    used = F.filter(F.arrays_zip("asked", "given"), lambda x: x["asked"] != "")
    matches = F.struct((F.col("shift") + F.col("item_at")).alias("at"), "item_at", used.alias("slots"))
    chained = (found.join(likely, pair).join(slots.where("clash"), place, "left_anti")
               .groupBy(*pair, "windows").agg(F.array_sort(F.collect_set(matches)).alias("matches"))
               .select(*pair, "windows", _longest_chain(F.col("matches")).alias("chain"))
               .select(*pair, F.col("chain.n").cast("long").alias("matched"), "windows",
                       F.exists("chain.slots", lambda x: x["asked"] != x["given"]).alias("reworded")).where(enough))
    return aligned.unionByName(chained).unionByName(_short_items(docs, benchmark, size))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return leaked_items(load(spark, root, "documents"), load(spark, root, "benchmark"))
