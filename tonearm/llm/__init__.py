"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take *documents*: a DataFrame with a long `doc_id` and a string `text`. Reporting operators ignore all other
columns, regardless of name; operators that filter or edit documents pass them through.
"""
