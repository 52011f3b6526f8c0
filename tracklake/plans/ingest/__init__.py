"""Ingestion of logged API responses and uploaded files into raw records."""
