"""DataFrame operators of the warehouse: windows, layers, reports and checks."""
