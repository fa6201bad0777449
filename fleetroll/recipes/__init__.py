"""Small, self-contained example queries, one per building block, to use as starting points for new reports."""
