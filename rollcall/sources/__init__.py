"""Readers and writers for exports, warehouse tables, SQL databases, XML and rejected records."""
