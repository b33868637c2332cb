"""Tests for the grantscope library."""
