"""Jobs: each reads the order tables under a root folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``orderlake.operators``.
"""
