"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. ``plans`` applies each operator to a
directory of tables, and ``stages`` wraps the operators used by the corpus pipeline.
"""
