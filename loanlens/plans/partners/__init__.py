"""Ingestion of partner CSV exports, given only their names and paths."""
