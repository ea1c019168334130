"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with at least ``doc_id`` (bigint) and ``text`` and returns its rows
with result columns added. Unless documented otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- A null ``doc_id`` sorts last. Documents with the same id are distinguished by their text.
- Extra columns pass through regardless of name, except that a result column overwrites an input
  column with the same name.
- Empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning.
"""
