"""Jobs and named queries: each takes a session and folder locations."""
