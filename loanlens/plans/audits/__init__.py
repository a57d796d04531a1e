"""Audits for the duplicates, orphan records and mismatches that distort the reports."""
