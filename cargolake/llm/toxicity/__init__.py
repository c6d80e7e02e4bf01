"""Toxicity scoring based on a weighted finite-state grammar of abusive clauses."""
