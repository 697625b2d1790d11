"""Test data builders, naive reference implementations of the jobs, and comparison helpers."""
