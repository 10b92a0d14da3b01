"""Operators for preparing text corpora, embeddings and chat data for training."""
