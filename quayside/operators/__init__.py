"""Batch operators over the message table and its companion tables."""
