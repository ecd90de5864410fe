"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. All operators follow
these conventions, in addition to those they document individually:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a document, so duplicate rows are counted and returned separately.
- Empty input produces an empty result with the normal output schema.
- Other columns are never read, and are overwritten if their name matches an output column.

The rest of the library does not depend on this package.
"""
