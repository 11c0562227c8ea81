"""Readers and writers: landing tables, raw CSV extracts, JDBC tables."""
