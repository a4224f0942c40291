"""Generic DataFrame -> DataFrame operators: cleaning, history, lookups, ranking, checks."""
