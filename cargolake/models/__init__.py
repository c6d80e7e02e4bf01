"""Predictive models trained on order history and evaluated on a later holdout period."""
