"""Readers and writers for zipped and plain delimited text, JSON documents and Parquet tables."""
