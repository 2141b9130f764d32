"""Readers for staging tables, and writers for scratch and published tables."""
