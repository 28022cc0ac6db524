"""Jobs that modify a warehouse. Each can be rerun after a failure without losing or duplicating rows."""
