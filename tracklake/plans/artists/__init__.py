"""Jobs for artist credits and the collaboration graph."""
