"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``, and follow these conventions:

- Words are delimited by ASCII whitespace, and lines by line feeds.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Operators that add columns pass all others through. Input columns named like an output column are overwritten, and
  temporary columns never collide with the caller's.

Each operator's docstring describes how it handles other nulls, ties and duplicate rows.
"""
