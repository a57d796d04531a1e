"""Text corpus preprocessing for language model training.

DataFrame operators read the ``doc_id`` and ``text`` columns. Per-document operators are column
expressions, which never add, drop or shuffle rows. Null text is treated as empty, and text is never
truncated. Other columns never affect the result, regardless of their names, and an output column
overwrites any existing column with the same name.
"""
