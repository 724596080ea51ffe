"""Relational operators over readings and messages (batch and, where noted, streaming)."""
