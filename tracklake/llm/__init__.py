"""Operators that turn a text corpus into training data for language models.

Operators read only their documented columns, so extra input columns never collide with internal ones. Unless
documented otherwise, each returns one row per input row: duplicate rows are preserved, a null ``doc_id`` is
passed through, null text is treated as empty, and an empty input produces an empty result.
"""
