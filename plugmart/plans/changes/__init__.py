"""Staging, merging and history tracking for the monthly change feed."""
