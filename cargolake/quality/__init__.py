"""Audits that report data quality issues, and validation checks that pass or fail a layer."""
