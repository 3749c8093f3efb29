"""Readers and writers: Parquet and CSV extracts, API envelopes, JDBC, stored tables."""
