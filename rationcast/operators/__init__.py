"""DataFrame transformations, parameterised by entity level where applicable."""
