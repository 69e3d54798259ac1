"""Structured Streaming jobs that keep marts current as monthly files arrive."""
