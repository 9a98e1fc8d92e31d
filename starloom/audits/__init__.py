"""Read-only checks of the source, the warehouse, the loads and the datamart."""
