"""Readers: the warehouse tables, reference data, inbox snapshot files and stored pages."""
