"""Expiry and stock-out monitoring for clinical trial supplies, on Apache Spark."""

__version__ = "0.1.0"
