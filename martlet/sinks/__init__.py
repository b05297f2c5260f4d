"""Stored tables: creation, keyed upserts, day-clustered layouts and appends."""
