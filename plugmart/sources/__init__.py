"""Readers for the raw inputs: Parquet tables, directories of files, export documents and sales files."""
