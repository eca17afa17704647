"""DataFrame -> DataFrame operators of the cohort study."""
