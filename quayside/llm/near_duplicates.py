"""Link documents whose word-shingle sets are nearly equal, and group what is linked."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quayside.llm.components import connected_components
from quayside.llm.tables import load, stored
from quayside.llm.text_arrays import WORD_FACTORS, mixed, runs_of_texts, shingle_sets
from quayside.operators.common import broadcast_if_small

BITMAP_LONGS = 8
LEADERS = (3, 12)  # leaders of a group of copies, round by round, before what is still apart is compared pair by pair
BLOCK = 128  # members of a tile that are compared at once with as many others
LOST_LINKS = 1e-13  # accepted chance that a true link shares no tile


def tile_count(percent: int) -> int:
    """How many of a set's smallest hashes to chain so that linked sets share a chain.

    Each of the smallest hashes of two linked sets is common to both with a
    chance of at least their similarity ``s``. The chance that no two of them in
    a row are common shrinks by the factor below with each hash.
    """
    s = percent / 100
    shrink = ((1 - s) + math.sqrt((1 - s) ** 2 + 4 * s * (1 - s))) / 2
    return math.ceil(math.log(LOST_LINKS) / math.log(shrink)) + 1


def _signature(size: int, chains: int):
    """A column function: text to its set's length, digest, bitmap and tile keys."""
    kind = pa.struct([("n", pa.int64()), ("set_id", pa.int64()), ("bits", pa.list_(pa.int64())),
                      ("keys", pa.list_(pa.int64()))])

    @F.arrow_udf("n long, set_id long, bits array<long>, keys array<long>")
    def signature(texts: pa.Array) -> pa.Array:
        rows = []
        for grams in shingle_sets(texts, size):
            if not len(grams):
                rows.append((0, None, None, None))
                continue
            digest = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)
            odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_LONGS),
                              minlength=64 * BITMAP_LONGS) & 1
            least = grams[:chains]
            keys = mixed(least[:-1] * WORD_FACTORS[0] + least[1:] * WORD_FACTORS[1])
            rows.append((len(grams), digest, np.packbits(odd.astype(np.uint8)).view(np.int64), keys.view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind.field(i).type) for i in range(4)], fields=list(kind))

    return signature


def _shingles(size: int):
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([grams.view(np.int64) for grams in shingle_sets(texts, size)], pa.list_(pa.int64()))

    return shingles


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Length of the intersection of two sorted arrays."""
    return pa.array([len(np.intersect1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True))
                     for a, b in zip(left, right)], pa.int64())


def _may_link(percent: int) -> Column:
    """False only where lengths or bitmaps prove that sets ``l`` and ``r`` cannot link.

    A bit is the parity of the shingles that hash to it, so the bits that differ
    are at most the shingles that are not shared, and half of what is left of
    both lengths bounds the overlap from above.
    """
    differ = sum((F.bit_count(F.col("l.bits")[i].bitwiseXOR(F.col("r.bits")[i])) for i in range(1, BITMAP_LONGS)),
                 F.bit_count(F.col("l.bits")[0].bitwiseXOR(F.col("r.bits")[0])))
    both = F.col("l.n") + F.col("r.n")
    most = F.floor((both - differ) / 2)
    return ((F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent)
            & (most * 100 >= (both - most) * percent))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least ``percent`` hundredths of Jaccard similarity.

    A document's set holds its distinct runs of ``size`` words, where words are
    cut at ASCII white space and A-Z is lower-cased. Documents with equal sets
    are one node. Nodes meet in tiles: the key of a tile is two neighbouring
    hashes among a set's smallest ones, and a band of set sizes. In a tile,
    sizes and bitmaps rule pairs out before shingle arrays are intersected
    exactly.

    First, every node is compared with the leaders of its tiles, and what links
    is merged. More leaders follow, from the largest group of each tile, for the
    nodes outside it. Only pairs that are still apart are then compared with each
    other, so a large group of copies never becomes all its pairs. The result
    equals the comparison of all pairs, but for a chance below 1e-13 per link.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links. Texts without words (NULL, empty, blank) have
    no shingles and link with nothing. An empty table gives an empty result.
    """
    signature = _signature(size, tile_count(percent))
    rows = stored(docs.select("doc_id", "text").withColumn("s", signature("text"))
                  .select("doc_id", "s.*"), "near_duplicates")
    nodes = (rows.where("n > 0").groupBy("set_id")
             .agg(F.min("doc_id").alias("first_doc"), F.first("n").alias("n")))
    step = -math.log(percent / 100)
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(step + 1e-9)).cast("int")
    # Linked sets mostly share several chains in a row: ``before`` tells the first of them, where the pair is compared.
    before = F.concat(F.array("set_id"), F.slice("keys", 1, F.size("keys") - 1)).alias("before")
    keys = (rows.where("n > 1").select("set_id", "n", F.explode(F.arrays_zip(F.col("keys").alias("key"), before)).alias("chain"))
            .select("set_id", "n", "chain.*"))
    shared = (keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where("low != high").select("key"))
    # Sizes of linked sets lie in one band or in two that touch: a node stands in its own tile and the next.
    members = stored(keys.join(shared, "key").select("key", "before", "set_id", "n", F.explode(F.array(band, band + 1)).alias("band"))
                     .distinct(), "near_duplicates")
    about = rows.where("n > 1").select("set_id", "n", "bits", "doc_id").dropDuplicates(["set_id"])
    undecided, links = members.withColumn("root", F.col("set_id")), None
    for count in LEADERS:
        draw = F.xxhash64("set_id", F.pmod("key", F.lit(count)), F.lit(count))
        leaders = (undecided.groupBy("key", "band", "root").agg(
                       F.count("*").alias("held"), F.max(F.struct(draw.alias("draw"), "set_id")).alias("drawn"))
                   .groupBy("key", "band").agg(F.max(F.struct("held", "drawn.draw", "drawn.set_id", "root")).alias("lead")))
        found = _linked(undecided.join(leaders, ["key", "band"]).where("root != lead.root")
                        .select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b")), about, docs, size, percent)
        links = found if links is None else links.union(found)
        root = connected_components(links, "near_duplicates")
        undecided = _undecided(members, root)
    apart = undecided.join(about.select("set_id", "bits"), "set_id")
    pairs = _close_pairs(apart.withColumn("home", band), percent)
    root = connected_components(links.union(_linked(pairs, about, docs, size, percent)), "near_duplicates")
    first = root.join(nodes, root.node == nodes.set_id).groupBy("root").agg(F.min("first_doc").alias("component"))
    home = root.join(first, "root").select(F.col("node").alias("set_id"), "component")
    named = nodes.join(home, "set_id", "left").select("set_id", F.coalesce("component", "first_doc").alias("component"))
    return rows.join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _compared(percent: int):
    """A column function: two blocks of one tile to the pairs in them that lengths and bitmaps do not rule out."""
    kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def compared(band: pa.Array, same: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        band, same = band.to_numpy(), same.to_numpy(zero_copy_only=False)
        (l_at, l), (r_at, r) = _columns(left), _columns(right)
        width = np.diff(r_at)
        ends = np.concatenate([[0], np.cumsum(np.diff(l_at) * width)])
        found = [np.zeros((3, 0), np.int64)]
        for first, last in runs_of_texts(ends, 4 * BLOCK ** 2):
            row = np.repeat(np.arange(first, last), np.diff(ends[first:last + 1]))
            i, j = np.divmod(np.arange(ends[first], ends[last]) - ends[row], width[row])
            i, j = i + l_at[row], j + r_at[row]
            n, m = l["n"][i], r["n"][j]
            keep = ((l["root"][i] != r["root"][j]) & (l["before"][i] != r["before"][j]) & (~same[row] | (l["set_id"][i] > r["set_id"][j]))
                    & (np.maximum(l["home"][i], r["home"][j]) == band[row])
                    & (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent))
            row, i, j, both = row[keep], i[keep], j[keep], (n + m)[keep]
            most = (both - np.bitwise_count(l["bits"][i] ^ r["bits"][j]).sum(axis=1, dtype=np.int64)) // 2
            keep = most * 100 >= (both - most) * percent
            found.append(np.stack([row[keep], l["set_id"][i[keep]], r["set_id"][j[keep]]]))
        row, a, b = np.concatenate(found, axis=1)
        at = np.searchsorted(row, np.arange(len(band) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], fields=list(kind)))

    return compared


def _columns(blocks: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Where each block's members start (and the last end), and the members' columns."""
    sizes, flat = blocks.value_lengths().to_numpy(), blocks.flatten()
    columns = {name: flat.field(name).to_numpy() for name in ("set_id", "root", "n", "home", "before")}
    columns["bits"] = pc.list_flatten(flat.field("bits")).to_numpy().view(np.uint64).reshape(-1, BITMAP_LONGS)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), columns


def _close_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` within a tile that are in different components and may link.

    A tile is cut into blocks of about ``BLOCK`` members, and blocks meet blocks,
    so a tile of any size is spread over tasks.
    A pair is reported in one of the two bands that it may share, and once for each
    row of neighbouring chains that it shares.
    """
    blocks = (apart.withColumn("block", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("held") / BLOCK)))
              .groupBy("key", "band", "block")
              .agg(F.collect_list(F.struct("set_id", "root", "n", "home", "before", "bits")).alias("members")))
    blocks = stored(blocks, "near_duplicates")
    return (blocks.alias("l").join(blocks.alias("r"), ["key", "band"]).where("l.block <= r.block")
            .select(F.inline(_compared(percent)("band", F.expr("l.block = r.block"), "l.members", "r.members"))))


def _undecided(members: DataFrame, root: DataFrame) -> DataFrame:
    """The members of tiles in which more than one component is left, with their components and the tile's count."""
    now = (members.join(root, members.set_id == root.node, "left")
           .select("key", "before", "band", "set_id", "n", F.coalesce("root", "set_id").alias("root")))
    several = (now.groupBy("key", "band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("held"))
               .where("low != high").select("key", "band", "held"))
    return stored(now.join(several, ["key", "band"]), "near_duplicates")


def _linked(pairs: DataFrame, about: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets that pass the bitmap bound and then the exact intersection."""
    pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(
        pairs.join(about.alias("l"), F.col("a") == F.col("l.set_id")).join(about.alias("r"), F.col("b") == F.col("r.set_id"))
        .where(_may_link(percent)).select("a", "b", F.col("l.n").alias("n_a"), F.col("r.n").alias("n_b")),
        "near_duplicates")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = about.select("set_id", "doc_id").join(ends, "set_id", "left_semi")
    sets = stored(docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
                  .select("set_id", _shingles(size)("text").alias("grams")).dropDuplicates(["set_id"]), "near_duplicates")
    common = _common("x", "y")
    return stored(
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("x")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("y")), "b")
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("both"), common.alias("common"))
        .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b"),
        "near_duplicates")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """All documents, grouped by links of 85 hundredths over runs of four words."""
    return similar_groups(load(spark, root, "documents"), size=4, percent=85)
