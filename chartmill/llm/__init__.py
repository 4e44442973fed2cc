"""Operators that prepare a text corpus for training language models. See the README in this folder.

Nothing else in the library depends on this package.
"""
