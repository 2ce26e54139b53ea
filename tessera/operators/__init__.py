"""DataFrame-to-DataFrame operators: weather records, cells, changes, text, keyed folds, windows, ML."""
