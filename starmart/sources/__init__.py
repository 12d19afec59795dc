"""File and database readers for source tables, and storage for warehouse tables."""
