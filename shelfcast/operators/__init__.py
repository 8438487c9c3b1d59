"""``DataFrame -> DataFrame`` transformations that process all series at once and chain with ``DataFrame.transform``."""
