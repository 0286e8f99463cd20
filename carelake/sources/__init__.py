"""Readers for the landed tables and for incoming extract files."""
