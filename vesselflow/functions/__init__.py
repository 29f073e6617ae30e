"""Scalar column functions: text parsing, cleaning rules, JSON events, archive names
and watch-box geometry."""
