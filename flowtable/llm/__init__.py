"""Operators that prepare web pages and documents as training data for language models.

Each module holds one operator that works on any DataFrame with the right columns; ``jobs``
applies them to the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` of a folder.
"""
