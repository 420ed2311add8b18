"""Structured Streaming jobs over the change feeds.

The jobs accept arbitrarily late data, and their results do not depend on micro-batch boundaries.
"""
