"""Readers that turn raw text and tables into typed DataFrames, and the writers."""
