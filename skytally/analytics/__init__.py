"""Reports over the flight history: traffic, tracks, fleets, proximity and data quality."""
