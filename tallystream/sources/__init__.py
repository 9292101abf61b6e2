"""Readers: CSV files, message topics, consumer-group positions and synthetic people."""
