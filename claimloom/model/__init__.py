"""DataFrame transformations that build the star schema: dimensions, facts, the data mart and reporting tables."""
