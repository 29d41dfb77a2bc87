"""Readers and writers for CSV deliveries, published Parquet tables and shared scratch space."""
