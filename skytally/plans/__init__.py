"""Batch jobs that combine sources, operators and storage. Each is safe to rerun."""
