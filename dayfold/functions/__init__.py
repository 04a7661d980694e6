"""Column -> Column helpers for the string, math, date/time and conditional families."""
