"""Spark ML models over the provider features."""
