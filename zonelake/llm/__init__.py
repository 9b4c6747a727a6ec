"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless its docstring
states otherwise, these rules apply:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each row is a separate document, even if its ID is null or duplicated.
- Other columns are ignored, regardless of name. Functions that filter documents return the input
  columns unchanged.
- Empty input produces an empty result with the usual output schema.
"""
