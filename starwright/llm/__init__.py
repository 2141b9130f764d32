"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators take DataFrames and column names. ``jobs`` applies each to the corpus tables in a source directory.
The rest of the library does not depend on this package.
"""
