"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Other
columns are ignored or passed through, regardless of their names. The rest of the library does not
depend on this package.
"""
