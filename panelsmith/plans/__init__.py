"""Panel pipelines composed from the operators, and one job per query."""
