"""Tests for the rackledger library."""
