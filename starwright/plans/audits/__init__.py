"""Audits that detect schema design flaws and data quality issues."""
