"""Readers that parse vendor data and legacy lakes into typed rows."""
