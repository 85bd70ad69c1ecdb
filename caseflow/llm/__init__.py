"""Prepare text for language model training: filter, deduplicate, redact, count, pack and shard documents.

These operators take a DataFrame with an integer ``doc_id`` column and a string ``text`` column. Two additional
operators whiten embeddings and repair conversations.
"""
