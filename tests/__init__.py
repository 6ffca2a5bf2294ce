"""Tests for the boxtally package."""
