"""Data lake, star schema, quality gates and KPIs for a storage and delivery operator.

Staging tables are ingested into bronze, conformed in silver, modelled as a star schema in gold and
published to a warehouse. Every step reconciles its row counts and is idempotent.
"""

__version__ = "0.1.0"
