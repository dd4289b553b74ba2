"""Jobs that read a source or stored table, apply operators, and write the result."""
