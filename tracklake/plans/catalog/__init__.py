"""Jobs for the current state and history of catalog tracks, albums and markets."""
