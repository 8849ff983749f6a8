"""Physical plans of the warehouse: storage layout, layer loads and refresh."""
