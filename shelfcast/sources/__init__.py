"""Input table readers and atomic output writers. An interrupted job never leaves a partially written table."""
