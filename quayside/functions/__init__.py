"""Column expressions: body decoding, tokenising, time buckets, JSON fields, option maps."""
