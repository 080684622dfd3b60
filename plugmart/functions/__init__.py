"""Column expressions. All are made of built-in functions, and no input text makes one of them fail."""
