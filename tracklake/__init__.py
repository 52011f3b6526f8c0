"""Spark jobs for a music data lake, loaded daily from a listening chart and a track catalog."""

__version__ = "0.1.0"
