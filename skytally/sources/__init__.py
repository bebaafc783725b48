"""Readers and writers for the feed, the lookup files and the text archive."""
