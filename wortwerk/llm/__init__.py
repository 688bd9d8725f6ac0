"""Preparation of language-model training data: filtering, deduplication, mixing and tokenisation.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to the tables of a folder.
"""
