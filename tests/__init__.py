"""Tests for gridloom."""
