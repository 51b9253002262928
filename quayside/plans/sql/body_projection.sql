-- Every row's body bytes.
SELECT delivery_id, body AS value FROM messages
