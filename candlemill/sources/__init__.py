"""Readers and writers for raw klines, bar files and stored tables."""
