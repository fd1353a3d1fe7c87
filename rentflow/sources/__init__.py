"""Reading and writing the rental tables."""
