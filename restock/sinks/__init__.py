"""Writers for restock outputs, filed by business date."""
