"""Explicit schemas, readers, writers and tables that persist between job runs."""
