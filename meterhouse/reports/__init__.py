"""Reports on the star schema. Each aggregates the facts before applying any window function or ranking."""
