"""DataFrame-to-DataFrame operators: the reporting model and every report."""
