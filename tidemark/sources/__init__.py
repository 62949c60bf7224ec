"""Readers for landed tables, venue payloads and feed documents."""
