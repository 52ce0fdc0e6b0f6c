"""Readers and writers at the edges: raw tables, export files, layers, JDBC."""
