"""Streaming jobs that keep reports and profiles current as event files arrive."""
