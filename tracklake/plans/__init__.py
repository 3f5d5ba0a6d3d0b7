"""Batch jobs that orchestrate sources and operators: import, export and refresh."""
