"""Operators for preparing text, pages and embeddings as training data."""
