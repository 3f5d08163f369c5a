"""Column expressions for money, dates, subscription cycles, CSV text and display labels."""
