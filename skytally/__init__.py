"""Air traffic analytics on Apache Spark: archive a flight feed, enrich it, publish indicators."""

__version__ = "0.1.0"
