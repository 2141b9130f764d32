"""Fact tables: transform measures to the grain, units and dimension keys required for reporting."""
