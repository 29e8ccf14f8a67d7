"""Next-bar direction classifiers, trained across many pairs, folds and hyperparameters at once."""
