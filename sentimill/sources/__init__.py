"""Readers for the raw review tables and landed CSV files."""
