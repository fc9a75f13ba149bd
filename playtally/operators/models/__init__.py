"""Spark ML models trained on the event log."""
