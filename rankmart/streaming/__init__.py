"""Structured Streaming loads and views over arriving overview documents."""
