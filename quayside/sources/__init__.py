"""Readers of the message table and its companion tables, batch or streaming."""
