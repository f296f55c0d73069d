"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames with the columns listed in its docstring and ignores any other columns,
regardless of their names. Null text is treated as an empty string. Texts are never truncated, and
empty input produces an empty result. Nothing else in the library depends on this package.
"""
