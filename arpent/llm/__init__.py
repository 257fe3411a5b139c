"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

All operators take and return DataFrames and process each text in full. Unless documented otherwise, they return
one row per input row, with the input columns plus result columns, which overwrite any columns of the same name.
Empty input produces an empty DataFrame with the usual output schema.
"""
