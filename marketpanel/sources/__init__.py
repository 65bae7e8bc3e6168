"""Decode landed feed payloads into observations and assign them to markets."""
