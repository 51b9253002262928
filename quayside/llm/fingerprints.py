"""Winnowed fingerprints of texts: few hashes that any long shared passage has in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_CHARS = 12   # longer runs without a space have a unit of this length at every character
GRAM = 4          # units hashed together
WINDOW = 16       # neighbouring grams of which one is kept
PLACE_BITS = 24   # of a kept gram's number; the other 40 are its hash
_UNIT = rf"(?=(\S{{{UNIT_CHARS}}}|(?<!\S)\S{{1,{UNIT_CHARS - 1}}}(?!\S)))\S"


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", gram: int = GRAM,
                 window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``name``: the winnowed fingerprint of column ``text``, an array of numbers.

    Units are runs of non-space characters. A run of more than 12 has a unit of 12
    characters at each of its places, so passages of texts without spaces are
    found wherever they start. Every run of ``gram`` units is hashed, and each
    window of ``window`` neighbouring hashes keeps its smallest one, the
    rightmost on ties. So two texts that share ``gram + window - 1`` units in a
    row always keep one hash in common. A kept gram is one number: its hash, and
    in the low 24 bits its place in the text (see :func:`places` and
    :func:`hashes`; places start anew after 16 million units). Case matters,
    white space does not.

    A text with fewer units than a gram is one gram; one with fewer grams than a
    window keeps its smallest hash. An empty, blank or NULL text keeps none.
    ``gram`` and ``window`` must be powers of two. Rows and other columns stay.
    """
    if gram & (gram - 1) or window & (window - 1):
        raise ValueError("gram and window must be powers of two")
    work = "work"
    while work in docs.columns:
        work += "_"
    units = F.transform(F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")),
                                             F.lit(_UNIT), F.lit(1)), lambda x: F.xxhash64(x))
    out = docs.withColumn(work, units)
    for width in _doublings(gram):
        out = out.withColumn(work, _neighbours(work, width, lambda a, b: F.xxhash64(a, b), F.xxhash64(work)))
    # Complementing the hash turns "smallest, then rightmost" into "largest".
    low = F.lit((1 << PLACE_BITS) - 1)
    out = out.withColumn(work, F.transform(work, lambda x, i: F.bitwise_not(x.bitwiseOR(low)).bitwiseOR(i.bitwiseAND(low))))
    for width in _doublings(window):
        out = out.withColumn(work, _neighbours(work, width, lambda a, b: F.greatest(a, b), F.array_max(work)))
    return out.withColumn(name, F.array_distinct(work)).drop(*({work} - {name}))


def _doublings(size: int) -> list[int]:
    return [1 << i for i in range(size.bit_length() - 1)]


def _neighbours(column: str, apart: int, join, all_of: Column) -> Column:
    """Join every element with the one ``apart`` places on; an array too short for that becomes ``all_of`` it."""
    x = F.col(column)
    rest = F.greatest(F.size(x) - apart, F.lit(0))
    return (F.when(F.size(x) > apart, F.zip_with(F.slice(x, 1, rest), F.slice(x, apart + 1, rest), join))
            .when(F.size(x) > 1, F.array(all_of)).otherwise(x))


def hashes(fingerprint: Column) -> Column:
    """The kept hashes, 40 bits each."""
    return F.transform(fingerprint, lambda x: F.bitwise_not(x).bitwiseAND(F.lit(-1 << PLACE_BITS)))


def places(fingerprint: Column) -> Column:
    """Where each kept gram starts, counted in units from 0."""
    return F.transform(fingerprint, lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes, places ignored: 0 to 1. Two empty ones are alike (1)."""
    a, b = hashes(left), hashes(right)
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / every)
