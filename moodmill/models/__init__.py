"""Fitted models: word vectors and the classifiers trained on them."""
