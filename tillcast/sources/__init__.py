"""Input readers, and writers for tables, submissions and intermediate results."""
