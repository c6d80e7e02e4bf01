"""Near-duplicate detection with 64-bit SimHash fingerprints."""
