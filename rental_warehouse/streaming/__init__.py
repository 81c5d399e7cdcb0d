"""Structured Streaming jobs over folders where daily feed files arrive."""
