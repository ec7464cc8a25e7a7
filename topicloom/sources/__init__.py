"""Readers and writers for text directories, Parquet tables, saved models and text-formatted results."""
