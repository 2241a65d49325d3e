"""Batch jobs that modify the warehouse. Each is safe to rerun, even after an interruption at any point."""
