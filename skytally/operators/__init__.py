"""Reusable DataFrame transformations for cleaning, enrichment, ranking and indicators."""
