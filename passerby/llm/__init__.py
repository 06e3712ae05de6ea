"""Operators that turn a web corpus into training data for language models. See README.md in this directory."""
