"""Readers and writers for the library's tables, text lines and models."""
