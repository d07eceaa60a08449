"""Skew-tolerant joins, running aggregates and graph algorithms."""
