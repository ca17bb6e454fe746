"""Readers and writers: landed tables, price payloads, CSV exports and the history export."""
