"""Jobs: each reads the stored tables from a folder, runs one operator with its standard
parameters, and returns the result DataFrame (write jobs return what they published, read back)."""
