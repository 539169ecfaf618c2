"""Batch jobs. Each composes operators, commits its tables to an output folder, and is safe to rerun."""
