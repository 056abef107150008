"""Column expressions: calendar, geodesy, text parsing, labels and error metrics."""
