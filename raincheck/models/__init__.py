"""Demand models fitted on Spark and stored as tables."""
