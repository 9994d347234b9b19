"""Structured Streaming jobs over the landing area and storage notifications."""
