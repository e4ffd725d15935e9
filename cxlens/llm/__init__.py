"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames;
``cxlens.llm.queries`` applies them to the tables of a folder.  Nothing
outside this package imports it.
"""
