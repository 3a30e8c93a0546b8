"""Readers for stored tables and export files, and writers for results."""
