"""Reusable per-session building blocks and graph/sequence operators."""
