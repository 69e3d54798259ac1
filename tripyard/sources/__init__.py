"""Readers and writers: raw tables, monthly CSV files, seeds and stored tables."""
