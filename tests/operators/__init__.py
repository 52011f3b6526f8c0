"""Test the DataFrame operators against pure-Python reference implementations."""
