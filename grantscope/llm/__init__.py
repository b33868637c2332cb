"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column and, where results reference documents, an
integer ``doc_id``. Unless documented otherwise, null text is treated as an empty string, other columns
pass through unchanged, and output columns overwrite input columns of the same name.
"""
