"""DataFrame plans that build the star schema from staging."""
