"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents (or pages);
``queries`` applies them to the tables of a folder with production settings.
"""
