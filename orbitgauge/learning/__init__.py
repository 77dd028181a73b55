"""Features, tree ensembles and evaluation metrics for predicting position error."""
