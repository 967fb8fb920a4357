"""Operators that prepare web text, pages and conversations as language-model training data."""
