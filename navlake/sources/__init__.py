"""Readers for the input topic, its file copy, the NAV table and the error topic."""
