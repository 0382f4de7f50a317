"""Operators that prepare text, web pages, chats and vectors for training language models."""
