"""Column expressions: parsing, daily measures, exact means and calendar attributes."""
