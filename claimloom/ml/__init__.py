"""Cost, denial and risk models that train on one service year and score the next."""
