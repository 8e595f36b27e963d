"""Pitch-by-pitch baseball analytics on Spark.

Cleans raw pitch exports, merges late and revised feed deliveries, and computes
arsenal, count, matchup, location and season summaries for every pitcher and
season in one job.  Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
