"""Warehouse models and reports as DataFrame -> DataFrame functions."""
