"""Dimensions: cleanse and deduplicate source records, resolve hierarchies and assign keys."""
