"""Pipelines that orchestrate other jobs."""
