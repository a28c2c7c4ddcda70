"""Operators that turn raw web text into training data for language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to
the tables in a folder.  Words are always maximal runs of characters other
than the six ASCII white-space characters, and letter case is folded for A-Z
only, so results do not depend on a locale.
"""
