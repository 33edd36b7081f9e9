"""Readers for archived tables, landing files and sockets, all with explicit schemas."""
