"""Feature engineering: derivation, encoding, scaling and screening."""
