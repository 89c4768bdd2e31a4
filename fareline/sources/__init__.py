"""Readers for the message topics and the JSON ride lake."""
