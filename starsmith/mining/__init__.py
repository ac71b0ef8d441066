"""Exact data mining algorithms: duplicate account detection and market basket analysis."""
