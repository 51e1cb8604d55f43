"""DataFrame-to-DataFrame operators of the retail engine, one module per stage."""
