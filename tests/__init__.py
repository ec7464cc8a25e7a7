"""Library tests, with pure-Python reference implementations and small test tables."""
