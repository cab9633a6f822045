"""Operators that prepare training text: filtering, de-duplication, redaction and packing.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of tables.
"""
