"""Jobs that use data profiling to design the schema, summary tables and file layout."""
