"""Readers and writers for the raw zone (JSON), the transformed zone (CSV, Parquet) and listings."""
