"""Readers that turn raw inputs into typed DataFrames, and text sinks."""
