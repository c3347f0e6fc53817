"""Readers: stored tables, raw log text and the side inputs of the reports and profiles."""
