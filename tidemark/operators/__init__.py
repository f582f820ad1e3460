"""DataFrame-to-DataFrame operators; column names are parameters, I/O stays outside."""
