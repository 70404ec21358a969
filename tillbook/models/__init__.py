"""Models fitted to the ledger with Spark. Results are deterministic for the same input data."""
