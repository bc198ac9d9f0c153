"""Operators for preparing text corpora that language models are trained on.

Every operator takes DataFrames and returns a DataFrame; nothing is gathered
whole on the driver or in one task. ``queries`` applies each operator with its
production parameters to the tables of a folder.
"""
