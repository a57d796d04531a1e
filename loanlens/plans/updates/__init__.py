"""Incremental updates to the loan book and loan history tracking."""
