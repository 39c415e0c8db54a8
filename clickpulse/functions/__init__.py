"""Column-level building blocks: parameter lookups, local clock, periods, labels."""
