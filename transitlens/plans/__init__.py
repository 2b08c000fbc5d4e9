"""Whole jobs: they read the landed tables, write their outputs and
return the DataFrame a caller looks at."""
