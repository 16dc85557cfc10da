"""Readers, writers and the two output formats: snapshot tables and topic logs."""
