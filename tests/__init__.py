"""Tests for the feedscope package."""
