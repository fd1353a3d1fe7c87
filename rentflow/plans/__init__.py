"""Jobs: each reads a folder of rental tables and returns or writes its result."""
