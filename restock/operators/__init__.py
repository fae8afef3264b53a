"""The restock operators: DataFrame-to-DataFrame functions over orders, stock and master data."""
