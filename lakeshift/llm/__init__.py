"""Preparation of text for training language models: one module for each operator."""
