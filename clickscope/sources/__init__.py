"""Readers for the clickstream tables."""
