"""Models trained on the loan book."""
