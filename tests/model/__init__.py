"""Brute-force reference implementation of every job in pure Python. It shares no code with the library."""
