"""Readers: warehouse folders, files by format, and relational databases over JDBC."""
