"""The four candidate classifiers and the persisted models used to score codes."""
