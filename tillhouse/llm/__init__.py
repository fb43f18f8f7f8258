"""Text preprocessing operators for language model training.

Operators take a DataFrame with an integer ID column and a text column (``doc_id`` and ``text`` by
default) and append their result columns. A result column overwrites an input column of the same
name; all other columns pass through, regardless of name. Empty input produces empty output.

The embedding and vocabulary operators instead return DataFrames with their own schemas.
"""
