"""Read-only reports on customers, craftsmen and sales."""
