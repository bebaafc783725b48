"""Iterative graph algorithms on the route network, implemented as joins and aggregations."""
