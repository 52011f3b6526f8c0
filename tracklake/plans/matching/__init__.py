"""Matching of chart songs to catalog tracks: scoring, coverage and recovery of missed matches."""
