"""Column expressions shared by the operators: JSON typing, time, text."""
