"""Readers and writers: input feeds, warehouse tables, files, databases and the weather service."""
