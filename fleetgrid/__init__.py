"""Grid counts and movement analytics for vehicle trackers, on Apache Spark."""

__version__ = "0.1.0"
