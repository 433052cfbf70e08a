"""Readers and writers for input tables, CSV exports, published tables and scratch storage."""
