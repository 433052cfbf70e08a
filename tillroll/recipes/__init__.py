"""Example queries on the stored model, one for each relational operation used in the reports.

Each is a short named query, intended as a starting point for custom analyses.
"""
