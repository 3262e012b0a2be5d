"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Text is never truncated, and null text is treated as an empty string.
- Each input row produces one output row, so duplicates are preserved, and an empty input produces
  an empty result with the usual output schema.
- Other columns pass through, but any that share a name with an output column are overwritten.

Each task holds a few megabytes of text in memory at a time, or a single document if that is larger.
Nothing else in the library imports this package.
"""
