"""Training and hyperparameter tuning for word vectors and classifiers.

Classifiers are trained on *examples*: rows with ``features array<double>`` and a ``label`` of 0 or 1.
"""
