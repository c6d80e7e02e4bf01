"""Exact substring deduplication using blockwise suffix arrays."""
