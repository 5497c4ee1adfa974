"""Column functions: JSON fields, time parsing, geometry, text and categories."""
