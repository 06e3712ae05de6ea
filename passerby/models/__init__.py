"""Models trained on the sightings archive."""
