"""Streaming versions of the batch loads, which update the same tables as documents and changes arrive."""
