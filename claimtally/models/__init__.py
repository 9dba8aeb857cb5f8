"""Statistical models of the delivered claims. Each aggregates claim lines into counts or profiles before fitting."""
