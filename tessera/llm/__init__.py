"""Operators for building language-model training data from large text tables.

Nothing outside this package imports it.  Operators take DataFrames and return
DataFrames; texts are always processed whole.
"""
