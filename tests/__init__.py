"""Test suite for adtally."""
