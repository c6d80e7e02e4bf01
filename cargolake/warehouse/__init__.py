"""Publish gold tables to the file-based or database warehouse that serves dashboards."""
