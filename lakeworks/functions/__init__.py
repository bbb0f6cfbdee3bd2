"""Column expressions shared by every model: calendar parts, exact rounding, text and labels."""
