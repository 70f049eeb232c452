"""Readers for tables, CSV extracts, workbooks and previously written upload files."""
