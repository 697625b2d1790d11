"""Expressions for parsing cells and labels, and SQL fragments for building indicators."""
