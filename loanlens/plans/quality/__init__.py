"""Dataset validation against rules and historical baselines."""
