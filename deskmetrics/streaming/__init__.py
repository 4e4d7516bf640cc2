"""Structured Streaming jobs that keep desk tables current as data lands."""
