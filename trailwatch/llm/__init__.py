"""Operators that turn a table of documents or web pages into training data."""
