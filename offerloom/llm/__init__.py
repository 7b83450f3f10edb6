"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame transformation in its own module, and ``queries`` applies them to
the tables in a data folder. The rest of the library doesn't depend on this package.
"""
