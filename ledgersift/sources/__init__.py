"""Readers and writers for message topics, CSV and Parquet directories, and transactional tables."""
