"""DataFrame operators: keyed groups and sorts, record rendering, character counts, sketches."""
