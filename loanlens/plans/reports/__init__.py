"""The four existing data marts and additional portfolio reports."""
