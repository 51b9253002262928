"""Score document quality by attention over passages, learnt from document labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quayside.llm.tables import load
from quayside.llm.text_arrays import runs_of_texts, text_buffer

PASSAGE_BYTES = 512
SPAN_FACTORS = np.random.default_rng(6).integers(1, 2 ** 32, 6, dtype=np.uint32)  # hash of six bytes
FEATURES = 257
HIDDEN, GATES = 24, 12
TRAINING_DOCS = 6000      # most labelled documents the fit looks at
TRAINING_PASSAGES = 48    # most passages of one document in the fit; scoring reads all


def passages(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each 512-byte passage, and each text's first passage (and the last end).

    A passage is described by the square roots of its byte frequencies and by
    the share of its 6-byte spans that are distinct. An empty text is one
    passage of zeros.
    """
    sizes = np.diff(starts)
    count = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(sizes)), count)
    begin = starts[text] + (np.arange(first[-1]) - first[text]) * PASSAGE_BYTES
    length = np.minimum(PASSAGE_BYTES, starts[text + 1] - begin)
    block = np.repeat(np.arange(len(length)), length)
    out = np.zeros((len(length), FEATURES), np.float32)
    if len(data):
        inside = np.arange(len(data)) - begin[block]
        out[:, :256] = np.bincount(block * 256 + data, minlength=len(length) * 256).reshape(-1, 256)
        out[:, :256] = np.sqrt(out[:, :256] / np.maximum(1, length)[:, None])
        cells = np.zeros((len(length), PASSAGE_BYTES), np.uint32)
        cells[block, inside] = data
        ahead, spans = cells, cells * SPAN_FACTORS[0]
        for factor in SPAN_FACTORS[1:]:
            ahead = ahead[:, 1:]
            spans = spans[:, :-1] + ahead * factor
        spans = np.where(np.arange(spans.shape[1]) < (length - len(SPAN_FACTORS) + 1)[:, None], spans | 1, 0)
        spans.sort(axis=1)
        out[:, 256] = (spans[:, 1:] != spans[:, :-1]).sum(axis=1) / np.maximum(1, length)
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: dict, x: np.ndarray, first: np.ndarray) -> dict:
    """Encode passages, weigh them by gated attention, score the weighted mean."""
    h = np.tanh(x @ model["enc"] + model["enc0"])
    t, s = np.tanh(h @ model["look"]), _sigmoid(h @ model["gate"])
    e = (t * s) @ model["weigh"]
    bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
    e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
    a = e / np.add.reduceat(e, first[:-1])[bag]
    z = np.add.reduceat(a[:, None] * h, first[:-1], axis=0)
    return {"h": h, "t": t, "s": s, "a": a, "bag": bag, "z": z, "y": _sigmoid(z @ model["out"] + model["out0"])}


def _gradients(model: dict, x: np.ndarray, first: np.ndarray, truth: np.ndarray) -> dict:
    f = _forward(model, x, first)
    h, t, s, a, bag = f["h"], f["t"], f["s"], f["a"], f["bag"]
    error = (f["y"] - truth) / len(truth)
    dz = (error[:, None] * model["out"])[bag]
    da = (dz * h).sum(axis=1)
    de = a * (da - np.add.reduceat(a * da, first[:-1])[bag])
    dg = de[:, None] * model["weigh"]
    dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
    dh = (a[:, None] * dz + dt @ model["look"].T + ds @ model["gate"].T) * (1 - h * h)
    return {"enc": x.T @ dh, "enc0": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ ds,
            "weigh": (t * s).T @ de, "out": f["z"].T @ error, "out0": np.array(error.sum())}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 14, batch: int = 128, rate: float = 0.01,
        seed: int = 0) -> dict:
    """Learn encoder, gated attention and classifier from bags of passages with one label each (Adam)."""
    rng = np.random.default_rng(seed)
    shapes = {"enc": (FEATURES, HIDDEN), "enc0": (HIDDEN,), "look": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
              "weigh": (GATES,), "out": (HIDDEN,), "out0": ()}
    model = {k: np.asarray(rng.normal(0, 0.3, v) if k not in ("enc0", "out0") else np.zeros(v), np.float32)
             for k, v in shapes.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    step = 0
    for epoch in range(epochs if bags else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
            grads = _gradients(model, np.concatenate([bags[i] for i in chosen]), first, labels[chosen])
            step += 1
            pace = rate * (0.2 if epoch >= epochs * 0.7 else 1)
            for k, g in grads.items():
                m, v = moments[k]
                m = 0.9 * m + 0.1 * g
                v = 0.999 * v + 0.001 * g * g
                moments[k] = (m, v)
                model[k] = np.asarray(model[k] - pace * (m / (1 - 0.9 ** step))
                                      / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8), np.float32)
    return model


def scorer(model: dict):
    """A column function: text to its score between 0 and 1, over all its passages."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, starts = text_buffer(texts)
        out = []
        for first, last in runs_of_texts(starts, 1 << 20):
            x, at = passages(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
            out.append(_forward(model, x, at)["y"].astype(np.float64))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score


@F.arrow_udf(BinaryType())
def _bag(texts: pa.Array) -> pa.Array:
    """A text's passages for the fit, evenly spaced when there are more than the limit."""
    data, starts = text_buffer(texts)
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        x, _ = passages(data[a:b], np.array([0, b - a]))
        keep = np.unique(np.linspace(0, len(x) - 1, min(len(x), TRAINING_PASSAGES)).astype(int))
        out.append(x[keep].astype(np.float16).tobytes())
    return pa.array(out, pa.binary())


def held_out() -> Column:
    """True for documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> dict:
    """Fit the model on at most ``most`` labelled documents, drawn by hash, never on held-out ones.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is skipped).
    Without any label the model stays untrained and scores carry no meaning.
    """
    drawn = (labels.where(F.col("quality").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", _bag("text").alias("bag")).collect())
    rows = sorted(rows, key=lambda row: (row[0], bytes(row[2])))
    bags = [np.frombuffer(bytes(row[2]), np.float16).astype(np.float32).reshape(-1, FEATURES) for row in rows]
    return fit(bags, np.array([row[1] for row in rows], np.float32))


def scored(docs: DataFrame, model: dict, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``, which replaces any other of that name; empty and NULL texts are scored as one empty passage."""
    return docs.withColumn(name, scorer(model)("text"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; label 1 is likelier where ``score`` is higher."""
    docs = load(spark, root, "documents")
    model = train(docs, load(spark, root, "labels"))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
