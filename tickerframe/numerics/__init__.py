"""Numerical routines with no built-in Spark equivalent. They run on NumPy arrays inside Spark tasks."""
