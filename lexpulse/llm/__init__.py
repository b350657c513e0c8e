"""Operators that clean, score, search and pack text for training language models."""
