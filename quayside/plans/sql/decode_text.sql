-- Every body decoded as UTF-8 with replacement.
SELECT delivery_id, {{text(body)}} AS value FROM messages
