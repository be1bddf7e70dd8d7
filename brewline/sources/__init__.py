"""Readers and writers for input tables, landing files, warehouse tables and shared scratch space."""
