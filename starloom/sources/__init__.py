"""Table definitions, readers and commit handling."""
