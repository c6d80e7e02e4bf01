"""Exact maximum inner product search (MIPS) over integer vectors."""
