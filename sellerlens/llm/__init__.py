"""Preparing text, pages and vectors for training language models, at corpus scale."""
