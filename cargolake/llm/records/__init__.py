"""Store token sequences in binary record files with checksums and an offset index."""
