"""Batch jobs that write or maintain stored data. Each is safe to rerun after an interruption."""
