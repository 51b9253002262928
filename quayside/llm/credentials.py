"""Find credentials in texts: by known forms, and by how random a string looks."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import load

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_-]{5,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_PLACES = np.full(128, len(ALPHABET), np.int64)
_PLACES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

SAMPLE_DOCS = 4000   # documents that labelled strings are taken from
THRESHOLD = 0.5      # mean log-likelihood ratio per character


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of credentials in known forms: named values, access keys, long hexadecimal strings."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _steps(string: str) -> np.ndarray:
    """Each pair of neighbouring characters as one number."""
    places = _PLACES[np.frombuffer(string.encode("ascii", "replace"), np.uint8) & 127]
    return places[:-1] * (len(ALPHABET) + 1) + places[1:]


def ratio_model(random: list[str], ordinary: list[str]) -> np.ndarray:
    """Log-likelihood ratios of character steps between two Markov models, each smoothed towards its single characters."""
    size = len(ALPHABET) + 1

    def chances(strings: list[str]) -> np.ndarray:
        counts = np.bincount(_steps("\n".join(strings)), minlength=size * size).reshape(size, size)
        overall = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * size)
        return np.log((counts + 5 * overall) / (counts.sum(axis=1, keepdims=True) + 5))

    return (chances(random) - chances(ordinary)).ravel()


def spans(text: str, model: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[int, int, int]]:
    """Known forms, and strings of 16 characters or more elsewhere that the random model explains better."""
    found = known_forms(text)
    more, at = [], 0
    for match in _STRING.finditer(text):
        start, end = match.span()
        while at < len(found) and found[at][2] <= start:
            at += 1
        overlaps = any(a < end and b > start for a, _, b in found[at:at + 8])
        if not overlaps and model[_steps(match[0])].mean() > threshold:
            more.append((start, 3, end))
    return sorted(found + more)


def train(docs: DataFrame, most: int = SAMPLE_DOCS) -> np.ndarray:
    """Fit both models on strings of at most ``most`` documents, drawn by hash.

    The labels come from the known forms: the credentials in them are random
    strings, all other identifiers are ordinary. Without any credential the
    random model gives all characters equal chances.
    """
    @F.arrow_udf("struct<random:array<string>,ordinary:array<string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            text = text or ""
            known = known_forms(text)
            random = [re.split(r"[:=\"' ]", text[a:b])[-1] for a, _, b in known]
            for a, _, b in reversed(known):
                text = text[:a] + " " + text[max(a, b):]
            out.append({"random": random, "ordinary": sorted(set(_IDENTIFIER.findall(text)))[:50]})
        return pa.array(out, pa.struct([("random", pa.list_(pa.string())), ("ordinary", pa.list_(pa.string()))]))

    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(most).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(labelled("text").alias("s")).collect()
    return ratio_model([x for row in rows for x in row.s.random], [x for row in rows for x in row.s.ordinary])


def found_secrets(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """All credentials of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. NULL is an empty
    text. Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``kind`` (``assign``, ``access``, ``hex`` or ``random``), ``start`` and ``end`` in
    characters, ordered by start, then kind.
    """
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t.as_py() or "", model, threshold)]
                         for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select("doc_id", scan("text").alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of all documents: counts by known form, a digest of those, and every span."""
    docs = load(spark, root, "documents")
    found = found_secrets(docs, train(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
