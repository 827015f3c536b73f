"""Preparation of training text: counting, filtering, deduplicating, mixing, sharding and packing.

Every operator is a function from DataFrames to a DataFrame.  ``jobs`` holds the entry
points that apply each one to a folder of tables.
"""
