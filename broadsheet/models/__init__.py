"""Models trained on the archive: categories, topics, volume, pickup and word similarity."""
