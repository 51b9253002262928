"""Analytics over landed message-queue traffic on Spark SQL and Structured Streaming.

Messages consumed from AMQP queues and exchange subscriptions are landed in a
replayable Parquet message table. Everything else -- decoding bodies, routing
through bindings, per-batch word counts, acknowledgement reports, redelivery
clean-up, bounded intake and checkpointed recovery -- is a DataFrame
transformation or a streaming sink over that table.
"""

__version__ = "0.1.0"
