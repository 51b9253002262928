"""Word operators: the connector's word count and what is built around it.

Text is the body decoded as UTF-8 with invalid sequences replaced, split on
runs of U+0020 (see :mod:`quayside.functions.text`). Every row counts,
redeliveries and rows landed twice included, and words compare byte for byte.
Counting is a partial (map-side) plus final hash aggregation, so a word that
dominates the traffic is combined inside each task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import MICROS_PER_HOUR
from quayside.functions.text import split_single_space, split_space_runs, decode_text, words_of


def project_body(messages: DataFrame) -> DataFrame:
    """Drop the envelope, keep the raw body bytes (and delivery_id to check rows)."""
    return messages.select("delivery_id", F.col("body").alias("value"))


def decoded_text(messages: DataFrame) -> DataFrame:
    return messages.select("delivery_id", decode_text("body").alias("value"))


def space_run_tokens(messages: DataFrame) -> DataFrame:
    return messages.select("delivery_id", split_space_runs(decode_text("body")).alias("tokens"))


def single_space_tokens(messages: DataFrame) -> DataFrame:
    return messages.select("delivery_id", split_single_space(decode_text("body")).alias("tokens"))


def explode_tokens(messages: DataFrame) -> DataFrame:
    """One row per word with its 0-based position in the message."""
    return messages.select("delivery_id", F.posexplode(words_of("body")).alias("pos", "word"))


def word_pairs(messages: DataFrame) -> DataFrame:
    """Every word occurrence as the pair (word, 1)."""
    return (messages.select(F.explode(words_of("body")).alias("word"))
            .select("word", F.lit(1).alias("n")))


def words(messages: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, carrying the ``keep`` columns."""
    return messages.select(*keep, F.explode(words_of("body")).alias("word"))


def word_count(messages: DataFrame, *by: str) -> DataFrame:
    """Occurrences of each word (per ``by`` group when given)."""
    return words(messages, *by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def distinct_words(messages: DataFrame) -> DataFrame:
    """Number of distinct words; 0 when there are no rows."""
    return words(messages).agg(F.count_distinct("word").alias("n"))


def top_words(messages: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per group: count descending, then word in byte order.

    The ``rank <= k`` filter over ``row_number`` is planned as a group limit that
    is applied before the shuffle as well as after it, so a large group never
    ships its whole vocabulary to one task.
    """
    counts = word_count(messages, *by)
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int"), "word", "n"))


def trending_words(messages: DataFrame, by: list[str], k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` words of each group and hour that rose most against the ``hours`` before it.

    A word counts once for each message that holds it. ``score`` compares that
    number (``n``) with the hourly mean before, both raised by one so that rare
    words don't lead. A group's first ``hours`` have nothing to compare with and
    give no rows. Messages with the same ``delivery_id`` must be given once.
    """
    hour = F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).alias("hour")
    first = messages.groupBy(*by).agg(F.min(hour).alias("first"))
    counts = (messages.select(*by, hour, F.explode(F.array_distinct(words_of("body"))).alias("word"))
              .groupBy(*by, "hour", "word").agg(F.count("*").alias("n")))
    # A word has one row an hour by now, however common it is.
    before = F.sum("n").over(Window.partitionBy(*by, "word").orderBy("hour").rangeBetween(-hours, -1))
    best = Window.partitionBy(*by, "hour").orderBy(F.desc("score"), "word")
    return (counts.withColumn("before", F.coalesce(before, F.lit(0))).join(first, by).where(F.col("hour") >= F.col("first") + hours)
            .withColumn("score", hours * (F.col("n") + 1) / (F.col("before") + hours))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(*by, F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), "rank", "word", "n", "before", "score"))


def approx_distinct_words(messages: DataFrame, by: list[str], lg_config_k: int = 14) -> DataFrame:
    """Exact word occurrences and an HLL sketch estimate of distinct words per group.

    Each group keeps one DataSketches HLL sketch of at most ``2**lg_config_k``
    4-bit registers (8 KB at the default), whatever its vocabulary; the sketch
    keeps small sets as an exact list of hash coupons, so small groups come out
    exact, and large ones within about 1%. Sketches skip empty strings, so each
    word is tagged with a one-character prefix: the empty word still counts.
    A group whose texts hold no word has a row with 0 and 0.
    """
    tagged = F.concat(F.lit("w"), F.col("word"))
    return (messages.select(*by, F.explode_outer(words_of("body")).alias("word")).groupBy(*by)
            .agg(F.count("word").alias("words"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k)).alias("distinct_est")))


def heavy_words(messages: DataFrame, share: float = 0.001, groups: int = 16,
                max_tracked: int = 16_384) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with estimated counts, in one pass.

    Each word is hashed to one of ``groups`` groups; per group a frequent-items
    sketch (``approx_top_k``, at most ``max_tracked`` counters per task) runs as
    a partial aggregate before the shuffle, so the vocabulary itself is never
    shuffled and each group's sketches merge in their own task. A reported
    count is an upper bound exceeding the true count by at most
    ``3.5 * N / max_tracked`` (about 0.0002 N at the default, even if one group
    held every word). Reporting words whose estimate reaches ``share * N``
    therefore includes every word at or above the share and none below
    ``share * N - 0.0002 N``. The total N is summed over the ``groups`` rows.
    """
    k = int(math.ceil(2 / share))
    per_group = (words(messages)
                 .groupBy(F.pmod(F.xxhash64("word"), F.lit(groups)).alias("g"))
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.expr(f"approx_top_k(word, {k}, {int(max_tracked)})").alias("top")))
    with_total = per_group.withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
    return (with_total.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("total") * F.lit(share))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n_est")))
