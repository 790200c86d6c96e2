"""Ingest, archive, reconcile and analyse bank transactions with Spark."""

__version__ = "0.1.0"
