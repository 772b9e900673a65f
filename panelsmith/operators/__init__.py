"""DataFrame operators of panel building: reduce, fill, join, splice, grade."""
