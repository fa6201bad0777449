"""Tests for the fleetroll package."""
