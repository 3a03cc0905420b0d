"""Readers and writers for CSV inputs and exports, Parquet tables and feature blocks."""
