"""Operators that turn a table of documents into training data for language models."""
