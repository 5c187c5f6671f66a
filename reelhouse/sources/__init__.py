"""Declared schemas, readers and writers of raw exports and warehouse tables."""
