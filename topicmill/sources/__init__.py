"""Readers and writers for job inputs and intermediate files."""
