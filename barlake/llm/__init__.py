"""Operators that transform a table of texts into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and follow the conventions below. ``chat``
and ``prefix_trie`` take conversation turns instead, and ``spelling`` reports on words.

- Null text is treated as empty, and text is never truncated.
- Other columns are only read if an operator documents them, so their names cannot collide with output columns.
- Reports have one row per input row, including duplicate rows and rows with null ids.
- The ``drop_...`` functions return the retained rows with all columns unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
