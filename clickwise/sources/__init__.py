"""Readers and writers for logs, tables and stored results."""
