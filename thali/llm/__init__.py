"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator with a general interface; ``queries`` binds
them to a folder of landed tables.
"""
