"""Tests that run the jobs through their entry points."""
