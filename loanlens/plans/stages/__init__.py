"""The five batch pipeline stages, from raw files to marts, and their orchestration."""
