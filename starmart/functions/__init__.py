"""Column expressions for strict casts, dates, exact measures and missing-value handling."""
