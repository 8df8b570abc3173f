"""Preparing text corpora for language-model training.

One module per operation; ``queries`` applies them to the tables of a data
folder.  Nothing outside this subpackage imports it.
"""
