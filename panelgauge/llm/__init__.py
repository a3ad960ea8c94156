"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a string column `text`. Those that compare or store
documents also require a long column `doc_id`. Per-document operators return the input with columns
added, overwriting any input column of the same name.
"""
