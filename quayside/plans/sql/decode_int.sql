-- Bodies that are whole 32-bit decimal integers; NULL otherwise.
WITH t AS (SELECT delivery_id, {{text(body)}} AS s FROM messages)
SELECT delivery_id, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS value FROM t
