"""DataFrame-in, DataFrame-out building blocks of the outcome-prediction pipeline."""
