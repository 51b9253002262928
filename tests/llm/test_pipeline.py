"""The whole pipeline over a small corpus: each stage drops what it should. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from quayside.llm.tables import load, stored
from quayside.session import fresh_work_dir
from quayside.sources.tables import table_path

ITEM = "the train leaves for Paris with 120 people and reaches Paris after 3 hours of a slow ride through the hills"


def test_every_stage_drops_what_it_should(spark):
    rng = random.Random(51)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randint(60, 150))) + "." for i in range(400)}
    junk = {i: " ".join("#$%|" * rng.randint(1, 3) for _ in range(80)) for i in range(400, 500)}
    copies = {i: texts[i - 500] + " More." for i in range(500, 520)}
    leaks = {i: f"{texts[i - 200]} {ITEM}" for i in range(520, 530)}
    rows = [(i, text, "en" if i % 2 else "de", "web" if i % 10 else f"s{i % 3}", 1) for i, text in (texts | junk | copies | leaks).items()]
    root = fresh_work_dir(spark, "test_pipeline")
    for name, table, schema in [("documents", rows, "doc_id long, text string, lang string, source string, score int"),
                                ("labels", [(i, int(i not in junk)) for i in range(500)], "doc_id long, quality int"),
                                ("benchmark", [(1, ITEM)], "item_id long, text string")]:
        spark.createDataFrame(table, schema).write.parquet(table_path(root, name))
    docs, left = load(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "test_pipeline")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "sharding" or "score" in docs.columns
    assert left["quality"] == (texts | copies | leaks).keys()
    # Texts that a leak repeats are near copies only if the item is a small part of them.
    assert left["near duplicates"] & (texts | copies).keys() == texts.keys()
    assert left["benchmark decontamination"] == texts.keys()
    assert 200 < len(left["mixing"]) < 400
    assert left["sharding"] == left["mixing"] and docs.where(F.col("shard").isNull()).isEmpty()
