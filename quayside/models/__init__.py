"""Predictive models and effect estimates fitted on the direct track's tables.

Scoring jobs train only on data before a start date. They return the actual outcome alongside each
later prediction, so every run is also a holdout evaluation.
"""
