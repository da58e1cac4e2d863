"""Operators that turn a raw corpus into training data for language models.

Each operator reads only the columns listed in its docstring, so extra input columns cannot collide
with its own, and returns an empty result for empty input. Filters preserve all input columns.
"""
