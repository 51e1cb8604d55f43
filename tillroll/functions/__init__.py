"""Column expressions: cleaning, formatting, money arithmetic and ordered lists."""
