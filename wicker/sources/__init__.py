"""Readers, parsers and versioned table folders."""
