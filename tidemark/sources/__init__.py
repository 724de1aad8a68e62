"""Readers for the stored bar table, landed quote payloads and per-symbol CSV
history files."""
