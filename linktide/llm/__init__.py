"""Prepare crawled text for language model training: filtering, deduplication, scanning and encoding.

Operators take DataFrames. Documents require the columns ``doc_id`` and ``text``; other columns are
ignored regardless of their names. ``jobs`` applies each operator to the tables in a corpus directory.
"""
