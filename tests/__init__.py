"""Tests for the fraudmart library."""
