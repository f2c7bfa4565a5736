"""Readers: named tables in a folder, JDBC slices, and the staged CSV dialect."""
