"""Operators that prepare a text corpus for training language models.

They read a table with an integer ``doc_id`` and a string ``text``, and share these conventions:

- Null text is treated as an empty string. Texts are always processed in full.
- Rows with the same ``doc_id`` but different text are distinct documents.
- Reports have one row per input row, so duplicate rows are each reported.
- Extra columns, regardless of name, are ignored by reports and passed through unchanged by the
  ``drop_`` functions. Empty input produces empty output.

Nothing else in the library imports this package.
"""
