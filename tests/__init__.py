"""Tests of the gurney library."""
