"""The fate of messages does not depend on how deliveries and answers arrive. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from quayside.plans.streams import message_lifecycle
from quayside.schema import TABLES
from quayside.session import fresh_work_dir
from quayside.sources.tables import table_path
from tests.builders import T0, messages_df


def test_late_answers_and_redeliveries_correct_rows_after_a_restart(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    came = [{"delivery_id": i, "message_id": m, "body": b, "ts": at(s)} for i, m, b, s in [
        (1, "m1", "x", 5), (2, "m1", "x", 9), (3, "m1", "y", 6), (4, None, "x", 7), (5, None, "x", 8), (6, "m6", "z", 1)]]
    answers = [(2, "c", "ack", None, at(20)), (1, "c", "reject", False, at(6)), (3, "c", "nack", True, at(7)), (4, "c", "nack", False, at(3)),
               (4, "c", "nack", False, at(9)), (5, "c", "reject", None, at(9)), (99, "c", "ack", None, at(1)), (6, "c", "ack", None, at(2))]
    want = {1: (2, at(5), "done", at(20), 15.0), 3: (1, at(6), "waiting", None, None), 4: (1, at(7), "dead", at(3), -4.0),
            5: (1, at(8), "waiting", None, None), 6: (1, at(1), "done", at(2), 1.0)}
    for first, second in [(slice(0, 3), slice(3, None)), (slice(4, None), slice(0, 4))]:
        root, folder = fresh_work_dir(spark, "test_lifecycle"), fresh_work_dir(spark, "test_lifecycle")
        for part, other in [(first, second), (second, first)]:
            messages_df(spark, came[part]).write.mode("append").parquet(table_path(root, "messages"))
            spark.createDataFrame(answers[other], TABLES["acks"]).write.mode("append").parquet(table_path(root, "acks"))
            rows = message_lifecycle(spark, root, folder).select("first_delivery_id", "deliveries", "first_ts", "fate", "settled_at", "took_s").collect()
        assert {r[0]: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)
