"""Readers for source files and snapshots, and storage for warehouse tables."""
