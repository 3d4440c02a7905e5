"""Table layouts and I/O for extracts, landed files, databases and stored tables."""
