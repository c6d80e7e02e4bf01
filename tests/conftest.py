"""Fixtures shared by all tests."""

from tests.support.fixtures import (
    empty,
    messy,
    sample_data,
    sample_lake,
    spark,
    staging,
    without_broadcasts,
)

__all__ = [
    "empty",
    "messy",
    "sample_data",
    "sample_lake",
    "spark",
    "staging",
    "without_broadcasts",
]
