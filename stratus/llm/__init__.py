"""Operators for preparing training text at scale; see the README's section on them."""
