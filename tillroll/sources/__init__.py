"""Reading and writing the landed, lookup and model tables."""
