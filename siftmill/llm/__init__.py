"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. An operator that adds columns returns one row per input row, including
duplicates and rows with a null id, and overwrites input columns of the same name. Null text is treated as an empty
string. Texts are processed in full. Empty input produces empty output.
"""
