"""Prepare text corpora for LLM training: filtering, deduplication, search, archives and mixing.

Row-level operators add their result columns to the input, overwriting any columns with the same
names. Other operators read only the specified columns and return a new DataFrame.
Texts are never truncated, and empty input produces empty output.
"""
