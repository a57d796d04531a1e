"""Loan jobs grouped by topic. Each ``queries`` module runs its jobs on a snapshot directory."""
