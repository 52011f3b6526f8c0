"""Dashboard metrics computed from summaries that stay compact as the lake grows."""
