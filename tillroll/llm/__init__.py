"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame -> DataFrame functions; ``queries`` applies
them to the tables of a folder.
"""
