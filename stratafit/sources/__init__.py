"""I/O for text datasets, bulk copies, idempotent outputs and versioned summary tables."""
