"""DataFrame-to-DataFrame operators.  Each takes tables and returns a lazy plan."""
