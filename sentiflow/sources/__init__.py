"""Readers for the project's tables, captured stream lines and score logs."""
