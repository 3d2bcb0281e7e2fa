"""Structured Streaming jobs over the report topic and their durable sinks."""
