"""Readers for the input tables and the line feed."""
