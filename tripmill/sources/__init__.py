"""Readers for input feeds and writers for results."""
