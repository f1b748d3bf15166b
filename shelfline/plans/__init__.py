"""End-to-end loads built from the operators: one batch, one day, many days."""
