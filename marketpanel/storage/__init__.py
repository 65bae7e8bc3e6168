"""Table storage: the warehouse, the shared scratch folder and the JSON export."""
