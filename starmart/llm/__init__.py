"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a separate document, even if its id is null or the row is a duplicate;
- empty input produces an empty result;
- other columns are passed through or ignored, and any that share an output column's name are
  overwritten.
"""
