"""Operators for preparing text as training data: sharding, fingerprints, filters, packing, scoring."""
