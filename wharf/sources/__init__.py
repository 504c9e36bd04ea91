"""Readers for tables and staged files, and the shared work area for written tables."""
