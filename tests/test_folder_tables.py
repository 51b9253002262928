"""Tables stored as one file, as a folder of files or partitioned stream the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.plans import publish, streams, words
from quayside.session import fresh_work_dir
from quayside.sources.tables import read_table

JOBS = [streams.read_queue, streams.queue_word_count_per_batch, streams.land_message_stream, streams.subscribe_exchange,
        streams.drop_redeliveries, streams.stream_metrics, words.word_count, publish.publish_outbox]


@pytest.fixture(scope="module")
def layouts(spark, sf0001):
    """The same small tables as folders of three files, and with messages partitioned."""
    roots = []
    for partitioned in (False, True):
        root = fresh_work_dir(spark, "folder_tables")
        for name in ("messages", "outbox", "stream_configs", "bindings"):
            writer = read_table(spark, sf0001, name).repartition(3).write
            if partitioned and name == "messages":
                writer = writer.partitionBy("redelivered")
            writer.parquet(f"{root}/{name}.parquet")
        roots.append(root)
    return roots


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_rows_do_not_depend_on_the_layout(spark, sf0001, layouts, job):
    def digest(root: str):
        rows = job(spark, root)
        columns = sorted(c for c in rows.columns if c != "batch_id")
        if job is streams.drop_redeliveries:  # which of several equal deliveries comes first is up to the files
            columns = ["broker", "vhost", "queue", "message_id", "body"]
        return rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()

    want = digest(sf0001)
    assert want[0] > 0
    assert [digest(root) for root in layouts] == [want, want]
