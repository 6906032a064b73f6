"""Reading the base tables and writing tables and exports."""
