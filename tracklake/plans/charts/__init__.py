"""Jobs for chart rank movements and play count trends.

Rows are deduplicated to one per song and day before any window function is applied, so a song's window
holds at most one row per run date regardless of duplicates in the feed.
"""
