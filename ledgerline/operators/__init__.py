"""DataFrame operators: keys, relational helpers, validation, cleaning,
history merges, table changes, gradebook analytics and text similarity."""
