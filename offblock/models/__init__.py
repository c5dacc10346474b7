"""Train, tune and apply the departure delay classifiers."""
