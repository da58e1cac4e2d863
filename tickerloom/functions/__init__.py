"""Column expressions for numbers, dates, reporting periods and ratios."""
