"""Sync membership tables with a mail directory that has no shared join key."""

__version__ = "0.1.0"
