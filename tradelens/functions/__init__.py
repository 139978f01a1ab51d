"""Column expressions: product codes, money, year flags and delimited text."""
