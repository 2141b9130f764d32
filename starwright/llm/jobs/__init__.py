"""Jobs that apply the corpus operators to source tables. Each takes a SparkSession and a source directory."""
