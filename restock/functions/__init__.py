"""Column expressions shared by the restock operators."""
