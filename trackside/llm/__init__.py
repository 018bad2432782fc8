"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

All operators take DataFrames and follow these conventions:

- Documents have an integer `doc_id` and a `text`. Null text is treated as empty, and text is never
  truncated, regardless of length.
- Each row is a separate document, even if it duplicates another. When selecting the smallest
  `doc_id`, nulls sort last and ties are broken by a hash of the text.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. Operators that return the input columns pass them through regardless
  of name, except that an added column overwrites an input column with the same name.
"""
