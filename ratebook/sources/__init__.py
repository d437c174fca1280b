"""I/O for XML input files, stored tables and scratch storage."""
