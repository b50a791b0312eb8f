"""Operators that prepare text, conversations and embeddings as language-model training data."""
