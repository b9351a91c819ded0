"""Tests for the parcelcast library."""
