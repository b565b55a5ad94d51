"""Tracker export readers and table storage backed by Parquet or relational databases."""
