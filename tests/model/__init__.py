"""Brute-force, pure-Python reference models of the jobs. They share no code with the library."""
