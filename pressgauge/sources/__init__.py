"""Readers and writers for input tables, landed payloads, the news store and exports."""
