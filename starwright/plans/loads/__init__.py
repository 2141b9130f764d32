"""Load jobs that maintain stored tables and can be safely interrupted and rerun at any point."""
