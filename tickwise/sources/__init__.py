"""Readers of vendor bar deliveries and writers of bar files."""
