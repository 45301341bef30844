"""Reading the raw exports and bar tables, and writing tables, views and reject sets."""
