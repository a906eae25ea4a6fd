"""Reading price files and input tables, and storing results."""
