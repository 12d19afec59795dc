"""Operators that turn raw text into training data for language models.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text`` column.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and a null ``doc_id`` is passed through like any other ID.
- Texts are never truncated, regardless of length.
- Duplicate rows each produce a result, and empty input produces empty output.
- An input column with the same name as an output column is overwritten. Others are unchanged.
"""
