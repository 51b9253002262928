"""Count tokens without moving texts: a broadcast table of frequent words, worker caches for the rest."""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import load

MODEL = "piece_bpe_32k.model"
SAMPLE_DOCS = 2000       # documents whose words the broadcast table is chosen from
FREQUENT_WORDS = 50_000  # most entries of the broadcast table
CACHED_WORDS = 400_000   # most entries of a worker's cache before it starts anew

# A word with the spaces before it, or a line break with what follows: no vocabulary piece reaches over either edge.
_PIECE = re.compile(r"\n[^ \u2581\n]*|[ \u2581]+[^ \u2581\n]*")


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _separable(model: bytes) -> bool:
    """Whether tokens never join what ``_PIECE`` cuts, so that its lengths add up to the text's length."""
    processor = _processor(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    joined = any("\u2581" in piece.lstrip("\u2581") or "\n" in piece for piece in pieces)
    return not joined and processor.encode("  a  b ", out_type=str)[0].startswith("\u2581\u2581")


def _length(model: bytes, word: str) -> int:
    """Tokens of a word as it stands inside a text.

    The library puts a space before every text. A word that brings its own
    spaces gives one of them up for that; a line break, which never joins the
    added space, loses that token.
    """
    if word[0] == "\n":
        return len(_processor(model).encode(word)) - 1
    return len(_processor(model).encode(word[1:])) if len(word) > 1 else 1


class _Lengths(dict):
    """Word to token count; what is missing is encoded and kept until the cache is full."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self._model, self._frequent = model, frequent

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS + len(self._frequent):
            self.clear()
            self.update(self._frequent)
        n = self[word] = _length(self._model, word)
        return n


def count_text(text: str, lengths: dict[str, int]) -> int:
    """Tokens of a whole text as the sum over its words."""
    if not text:
        return 0
    return sum(map(lengths.__getitem__, _PIECE.findall(" " + text)))


_CACHES: dict[int, _Lengths] = {}


def token_counter(spark: SparkSession, model: bytes, frequent: dict[str, int]):
    """A column function: text to its number of tokens. ``frequent`` is broadcast once; workers keep their own misses."""
    shared = spark.sparkContext.broadcast((model, frequent))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        model, frequent = shared.value
        if not _separable(model):
            return pa.array([len(_processor(model).encode(t)) if t else 0 for t in texts.to_pylist()], pa.int64())
        lengths = _CACHES.get(id(frequent))
        if lengths is None:
            _CACHES.clear()
            lengths = _CACHES[id(frequent)] = _Lengths(model, frequent)
        return pa.array([count_text(text.as_py(), lengths) for text in texts], pa.int64())

    return count


def read_model(spark: SparkSession, path: str) -> bytes:
    """The tokenizer file, from this machine's disk or any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def frequent_lengths(docs: DataFrame, model: bytes, most: int = FREQUENT_WORDS, sample: int = SAMPLE_DOCS) -> dict[str, int]:
    """Token counts of the words most frequent in at most ``sample`` documents. The choice changes speed, never a count."""
    @F.arrow_udf("map<string,long>")
    def words(texts: pa.Array) -> pa.Array:
        found = [Counter(_PIECE.findall(" " + t)) if t else {} for t in texts.to_pylist()]
        return pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.int64()))

    some = docs.where("text IS NOT NULL").select("text").limit(sample)
    rows = (some.select(F.explode(words("text")).alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n"))
            .where("n > 1").orderBy(F.desc("n"), "word").limit(most).collect())
    return {row[0]: _length(model, row[0]) for row in rows}


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, as the tokenizer library counts them for a text of its own.

    A text is cut into words with the spaces before them. The tokenizer's pieces
    never reach over such a cut, so the counts of the words add up. Most words
    are looked up in a small broadcast table; the rest are encoded once per
    worker and cached, so no word is shuffled. For a vocabulary whose pieces do
    reach over cuts, whole texts are encoded instead.

    Needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty
    texts have no bytes and no tokens. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than ``limit``).
    """
    frequent = frequent_lengths(docs, model) if _separable(model) else {}
    count = token_counter(docs.sparkSession, model, frequent)
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is the folder of tokenizer files (default: ``TOKENIZER_DIR``)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(load(spark, root, "documents"), read_model(spark, f"{folder.rstrip('/')}/{MODEL}"))
