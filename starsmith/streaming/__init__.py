"""Update warehouse tables from streams, applying each micro-batch exactly once.

Watermarks are not used because late rows must never be dropped. State is kept in warehouse tables rather than in the
executors' state store, where it would grow without bound.
"""
