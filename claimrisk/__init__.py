"""Detect, rank and explain potentially fraudulent healthcare providers from claims data using Spark."""
