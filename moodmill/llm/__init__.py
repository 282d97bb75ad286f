"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Other
columns are ignored regardless of name, and operators that filter or rewrite documents pass them through unchanged.
Nothing else in the library depends on this package.
"""
