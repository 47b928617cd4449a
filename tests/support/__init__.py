"""Test data builders and single-node reference implementations of the jobs."""
