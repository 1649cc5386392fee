"""Domain models composed from the operators, and the warehouse model graph."""
