"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrame to DataFrame.  ``queries`` applies
them to the whole text tables; nothing else in the library imports this package.
"""
