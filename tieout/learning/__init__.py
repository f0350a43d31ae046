"""Models trained on historical ledger codings, names and manual reviews.

Each job trains on rows before a cutoff and predicts on the rest, so it can be evaluated on
held-out data.
"""
