"""Operators that prepare large text and page collections as language-model training data."""
