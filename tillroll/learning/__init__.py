"""Machine learning models trained on order history.

Predictive models take a ``cutoff``. They train only on outcomes known before it and return the actual outcome
alongside each prediction, so every run doubles as a holdout evaluation.
"""
