"""Slowly changing dimensions: build and validate history, and join facts to dimension versions."""
