"""Readers and writers for input tables, the result warehouse, CSV, JDBC, manifests and scratch storage."""
