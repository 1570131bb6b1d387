"""Streaming source and sink, with helpers for running queries on them."""
