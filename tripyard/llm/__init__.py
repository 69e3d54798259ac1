"""Operators that turn raw web text into training data for language models.

Each module holds one operator as a DataFrame function with its own interface,
and `queries` applies them to whole tables of documents, pages and embeddings.
"""
