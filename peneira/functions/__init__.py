"""Column expressions that clean or parse single values. Each takes a column or column name and returns a column."""
