"""Operators that turn raw text, web pages, chats and embeddings into training data for language models.

Nothing else in flowsift depends on this package.
"""
