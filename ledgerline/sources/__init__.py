"""Table schemas, readers and the versioned store the write jobs publish to."""
