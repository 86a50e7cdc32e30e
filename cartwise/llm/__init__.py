"""Preparing text, web pages and vectors for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the stored tables and derives compact, comparable results.
"""
