"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` (bigint), ``text`` and, for the host rules, ``source``.
All operators follow the same conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators named ``with_...`` preserve the input rows and columns. Their output columns
  overwrite input columns of the same name. No other column names are reserved.
- An empty input produces an empty result with the usual schema.
"""
