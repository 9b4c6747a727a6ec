"""Trusted zone: clean, cast, deduplicate and merge the raw feeds."""
