"""Find and cut every byte of a long string that also stands somewhere else in the corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import load, stored
from quayside.llm.text_arrays import SpanHashes, mixed, runs_of_texts, text_buffer

SPAN = 200           # bytes that must stand elsewhere
GRAM = 40            # bytes that name a first bucket
STARTS = SPAN - GRAM + 1
STEPS = (12, 1)      # how finely buckets are told apart, round by round
PLACE = np.uint64((1 << 31) - 1)
SEGMENT = 1 << 17    # bytes hashed at once, so that the arrays stay in a core's cache

ANCHOR = "array<struct<bucket:long,context:long,at:int,near:int,far:int>>"
CONTEXT = "array<struct<bucket:long,context:long,at:int,near:int,far:int,weight:int,bytes:binary>>"


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Choose one 40-byte gram for each 200-byte string of these texts: the one with the smallest hash, leftmost on ties.

    The choice depends on the string alone, so equal strings choose equal grams
    at equal places. Neighbouring strings mostly share their gram: a row stands
    for the strings that start ``near`` to ``far`` bytes before it. Returns text
    number, bucket (hash of the gram), context (hash of all those strings
    together), place, near and far.
    """
    hashes = SpanHashes(data)
    grams = hashes.every(GRAM)
    count = np.maximum(0, np.diff(starts) - SPAN + 1)
    total = int(count.sum())
    if not total:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    least, width = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while width < STARTS:
        step = min(width, STARTS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(count)), count)
    begin = starts[text] + np.arange(total) - (np.cumsum(count) - count)[text]
    chosen = (least[begin] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    at, low, high = chosen[first], begin[first], begin[np.append(first[1:], total) - 1]
    near, far, text = at - high, at - low, text[first]
    context = hashes.of(low, high + SPAN) ^ mixed((near * SPAN + far).astype(np.uint64))
    return text, grams[at].view(np.int64), context.view(np.int64), at - starts[text], near, far


def _segments(starts: np.ndarray):
    """Runs of whole texts, and a long text in overlapping pieces: first text, boundaries, and the piece's offset."""
    for first, last in runs_of_texts(starts, SEGMENT):
        if starts[last] - starts[first] <= 2 * SEGMENT:
            yield first, starts[first:last + 1], 0
        else:
            for begin in range(starts[first], starts[last] - SPAN + 1, SEGMENT):
                yield first, np.array([begin, min(begin + SEGMENT + SPAN - 1, starts[last])]), begin - starts[first]


def _anchor_rows():
    kind = pa.struct([("bucket", pa.int64()), ("context", pa.int64()), ("at", pa.int32()), ("near", pa.int32()),
                      ("far", pa.int32())])

    @F.arrow_udf(ANCHOR)
    def rows(texts: pa.Array) -> pa.Array:
        data, starts = text_buffer(texts)
        found = [[np.zeros(0, np.int64)] for _ in range(6)]
        for first, edges, offset in _segments(starts):
            text, bucket, context, at, near, far = anchors(data[edges[0]:edges[-1]], edges - edges[0])
            for column, values in zip(found, (text + first, bucket, context, at + offset, near, far)):
                column.append(values)
        text, *columns = map(np.concatenate, found)
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        struct = pa.StructArray.from_arrays([pa.array(c).cast(kind.field(i).type) for i, c in enumerate(columns)],
                                            fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(ends), struct)

    return rows


def _identity(*parts) -> int:
    digest = hashlib.blake2b(digest_size=8)
    for part in parts:
        digest.update(part if isinstance(part, bytes) else b"%d," % part)
    return int.from_bytes(digest.digest(), "little", signed=True)


def _lists(counts: np.ndarray, **columns) -> pa.Array:
    """A list column of structs from flat columns and the length of each list."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    values = [column if isinstance(column, pa.Array) else pa.array(column) for column in columns.values()]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(values, names=list(columns)))


def _with_bytes():
    """The bytes of each open anchor's strings, cut from the text."""
    @F.arrow_udf(CONTEXT)
    def cut(texts: pa.Array, open_anchors: pa.Array) -> pa.Array:
        data, starts = text_buffer(texts)
        row, flat = pc.list_parent_indices(open_anchors).to_numpy(), open_anchors.flatten()
        columns = {name: flat.field(name) for name in ("bucket", "context", "at", "near", "far", "weight")}
        at = starts[row] + columns["at"].to_numpy()
        begin, end = at - columns["far"].to_numpy(), at - columns["near"].to_numpy() + SPAN
        columns["bytes"] = pa.array([data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())], pa.binary())
        return _lists(np.bincount(row, minlength=len(texts)), **columns)

    return cut


def _finer(step: int):
    """Tell a bucket's strings apart by what stands at later offsets.

    The starts are cut into cells of ``step`` neighbours. All strings of a cell
    have some bytes in common, which name the new bucket.
    """
    @F.arrow_udf("array<struct<bucket:long,context:long,near:int,far:int,bytes:binary>>")
    def split(bucket: pa.Array, near: pa.Array, far: pa.Array, data: pa.Array) -> pa.Array:
        buckets, contexts, nears, fars, strings, counts = [], [], [], [], [], []
        for name, low, high, text in zip(bucket.to_pylist(), near.to_pylist(), far.to_pylist(), data):
            text = text.as_py()
            counts.append(high // step - low // step + 1)
            for cell in range(low // step, high // step + 1):
                a, b = max(low, cell * step), min(high, cell * step + step - 1)
                part = text[high - b:high - a + SPAN]
                common = text[high - cell * step:high - (cell * step + step - 1) + SPAN]
                buckets.append(_identity(name, cell, common))
                contexts.append(_identity(a, b, part))
                nears.append(a)
                fars.append(b)
                strings.append(part if step > 1 else b"")
        return _lists(np.array(counts), bucket=pa.array(buckets, pa.int64()), context=pa.array(contexts, pa.int64()),
                      near=pa.array(nears, pa.int32()), far=pa.array(fars, pa.int32()), bytes=pa.array(strings, pa.binary()))

    return split


def _refined(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split buckets into strings known to stand elsewhere, and what must be told apart more finely.

    A bucket with one member is unique and goes. If all members have one
    context, all their strings are repeated; so are those of any context that
    occurs twice. Of each context in a bucket with several, one member goes on,
    weighted 2 if there are more of its kind. Only counts and extremes are
    gathered by bucket, so a very common bucket is combined before it moves.
    """
    shared = (rows.groupBy("bucket").agg(F.sum("weight").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
              .where("n > 1").select("bucket", (F.col("low") == F.col("high")).alias("alike")))
    held = stored(rows.join(shared, "bucket"), "repeats")
    several = held.where("NOT alike")
    member = [c for c in rows.columns if c not in ("bucket", "context", "weight")]
    kinds = stored(several.groupBy("bucket", "context").agg(
        F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"), F.min(F.struct(*member)).alias("member")), "repeats")
    twice = several.join(kinds.where("weight > 1").select("bucket", "context"), ["bucket", "context"])
    place = ["doc_id", "at", "near", "far"]
    return (held.where("alike").select(*place).union(twice.select(*place)),
            kinds.select("bucket", "context", "weight", "member.*"))


def _by_document(repeated: DataFrame) -> DataFrame:
    """The repeated strings of each document as byte ranges."""
    return repeated.groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + SPAN).alias("end"))).alias("ranges"))


def _cut():
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        row, flat = pc.list_parent_indices(ranges).to_numpy(), ranges.flatten()
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        starts, stops = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        for i, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            kept, removed, runs, last = hashlib.sha256(), 0, 0, -1
            view, own = memoryview(data), slice(ends[i], ends[i + 1])
            for start, end in sorted(zip(starts[own].tolist(), stops[own].tolist())):
                if start > last:
                    kept.update(view[max(last, 0):start])
                    runs += 1
                    removed += end - start
                elif end > last:
                    removed += end - last
                last = max(last, end)
            kept.update(view[max(last, 0):])
            out.append({"n_bytes": len(data), "n_removed": removed, "n_spans": runs, "kept_sha256": kept.hexdigest()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept_sha256", pa.string())]))

    return digest


def repeated_bytes_cut(docs: DataFrame) -> DataFrame:
    """Cut each byte that lies in a 200-byte string which also starts anywhere else, in any document.

    Bucket-pointer refinement over sampled positions: every 200-byte string is
    found through one 40-byte gram inside it. Grams make the first buckets;
    buckets with different members are refined by identifiers of what stands at
    later offsets, and the refined buckets again, until each holds equal strings
    only. Only strings in shared buckets travel, so the work follows the amount
    of repetition. Identifiers have 64 bits within a bucket that has 64 bits.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``doc_id`` names one
    text; repeated rows count as copies of each other. NULL is an empty text, and
    texts under 200 bytes stay whole. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the bytes left.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    first = docs.select("doc_id", F.inline(_anchor_rows()("text"))).withColumn("weight", F.lit(1))
    repeated, unclear = _refined(first)
    asked = unclear.groupBy("doc_id").agg(
        F.collect_list(F.struct("bucket", "context", "at", "near", "far", "weight")).alias("unclear"))
    digest = _cut()

    def waiting(rows: Column) -> Column:
        return F.coalesce(F.exists(rows, lambda x: x["weight"] == 1), F.lit(False))

    met = docs.join(_by_document(repeated).join(asked, "doc_id", "full"), "doc_id", "left")
    met = stored(met.select("doc_id", F.when(waiting(F.col("unclear")), F.col("text")).alias("text"), "ranges",
                            digest("text", "ranges").alias("cut"), _with_bytes()("text", "unclear").alias("unclear")), "repeats")
    rows = met.select("doc_id", F.inline("unclear"))
    later = None
    for step in STEPS:
        finer = rows.select("doc_id", "at", "weight", F.inline(_finer(step)("bucket", "near", "far", "bytes")))
        repeated, rows = _refined(finer if step > 1 else finer.drop("bytes"))
        later = repeated if later is None else later.union(repeated)
    rest = met.where("text IS NOT NULL").join(
        _by_document(later).withColumnRenamed("ranges", "more"), "doc_id", "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    rest = rest.select("doc_id", digest("text", F.concat(F.coalesce("ranges", none), F.coalesce("more", none))).alias("cut"))
    return met.where("text IS NULL").select("doc_id", "cut.*").union(rest.select("doc_id", "cut.*"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after repeated strings are cut."""
    return repeated_bytes_cut(load(spark, root, "documents"))
