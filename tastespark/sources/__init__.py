"""Readers for the raw exports and writers for the job outputs."""
