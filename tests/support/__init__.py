"""Test helpers: assertions, synthetic datasets and brute-force reference implementations."""
