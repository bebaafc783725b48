"""Geospatial, text and time column helpers that use only built-in Spark expressions."""
