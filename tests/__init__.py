"""Tests for the passerby package."""
