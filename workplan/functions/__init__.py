"""Column -> Column helpers: cells, dates, names and numbers."""
