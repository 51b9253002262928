"""Small message tables built inside tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from quayside.schema import MESSAGE_COLUMNS, MESSAGES

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)

DEFAULTS = {
    "delivery_id": None, "broker": "localhost:5672", "vhost": "/", "queue": "testQ", "exchange": "golden.exchange",
    "routing_key": "", "message_id": None, "producer": "p1", "seq": 0, "published_at": None, "ts": T0,
    "redelivered": False, "content_type": "text/plain", "headers": None, "body": b"",
}


def message(**fields) -> tuple:
    row = {**DEFAULTS, **fields}
    if isinstance(row["body"], str):
        row["body"] = row["body"].encode()
    return tuple(row[c] for c in MESSAGE_COLUMNS)


def messages_df(spark, rows: list[dict]):
    data = [message(**({"delivery_id": i + 1, "seq": i} | r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGES)


def write_table(df, root: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet.dir")
    # A table is a single Parquet file named <name>.parquet under root, as the loaders expect.
    import glob
    import shutil
    part = glob.glob(f"{root}/{name}.parquet.dir/part-*.parquet")[0]
    shutil.copyfile(part, f"{root}/{name}.parquet")
