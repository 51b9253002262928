"""Default targets of the bundled jobs, taken from the example broker topology.

Every job accepts its own broker, vhost, queue, exchange or stream id; these
defaults only make the jobs runnable as they are.
"""

BROKER = "mq1.north.example:5672"
HOST, PORT = "mq1.north.example", 5672

# A queue carrying plain text (order events fanned out from shop.order.created).
TEXT_QUEUE = (BROKER, "/", "tracker-order.q5")
# A queue carrying decimal integers, in the billing vhost.
INT_QUEUE = (BROKER, "billing", "notifier-report.q9")
# A queue carrying decimal integers on the default vhost.
INT_QUEUE_DEFAULT_VHOST = (BROKER, "/", "collector-refund.q41")
# An exchange subscription on the default vhost and its start time.
TEXT_EXCHANGE = (BROKER, "/", "shop.order.created")
SINCE = "2025-06-04 00:00:00"
# A configured integer stream (broker URI, prefetch, a case-variant key).
INT_STREAM_ID = 7121024075
# The exchange carrying device telemetry as JSON.
TELEMETRY_EXCHANGE = "telemetry.device.reading"
