"""Runnable jobs: each takes a session and the folder holding the tables, plus its parameters.

``root`` is a folder with ``messages.parquet``, ``acks.parquet``,
``bindings.parquet``, ``stream_configs.parquet``, ``receiver_log.parquet`` and
``outbox.parquet``. Jobs that keep state or write outputs put them in a fresh
folder below ``spark.checkpoint.dir``.
"""
