"""Batch jobs that modify tables. Each commits atomically and can be rerun after an interruption."""
