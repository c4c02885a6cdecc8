"""Operators that turn a raw corpus into training data for language models.

All operators read a table of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and long text is never truncated.
- Every input row produces one output row, including duplicate rows and rows with a null or duplicate ``doc_id``.
- Ties are broken by the lowest ``doc_id``, with nulls last.
- Other columns pass through, but are overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
