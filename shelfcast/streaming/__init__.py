"""Tables that are incrementally updated with Structured Streaming.

Late data is always processed, so these streams use no watermark and their state is never evicted.
"""
