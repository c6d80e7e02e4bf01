"""Byte-level BPE encoding and decoding using a memory-mapped lexicon of frequent words."""
