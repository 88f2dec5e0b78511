"""Record linkage models trained on the source data and past reviews."""
