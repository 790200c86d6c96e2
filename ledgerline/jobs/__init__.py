"""Batch jobs. Each takes its data locations as arguments and is safe to rerun if interrupted."""
