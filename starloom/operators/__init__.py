"""Generic DataFrame operators, independent of the sales model. Each handles heavily skewed keys."""
