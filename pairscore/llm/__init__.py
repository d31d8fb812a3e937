"""Operators that prepare documents and web pages as language-model training data."""
