"""Models trained on the star schema. Predictive models train on trips before a cutoff date and score the rest."""

from datetime import date

# Default train/test split date: the first day excluded from training.
DEFAULT_CUTOFF = date(2025, 3, 1)
