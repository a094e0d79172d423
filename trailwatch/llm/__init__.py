"""Preparing text corpora for language-model training: duplicates, filters, mixing and packing.

``jobs`` holds one function per job over a folder of stored tables; the other
modules hold the operators, which take and return DataFrames.
"""
