"""Column expressions for hours, file names, text fields, domain codes and titles."""
