"""Operators for preparing language-model training text as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to whole tables with production settings.
"""
