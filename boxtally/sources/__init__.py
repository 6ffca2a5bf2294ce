"""Readers and writers: Parquet inputs, CSV uploads, JSON handover payloads and catalog tables."""
