-- Outbox text as UTF-8 bytes.
SELECT outbox_id, encode(text) AS body FROM outbox
