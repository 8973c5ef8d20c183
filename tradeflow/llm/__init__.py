"""Corpus preparation for language-model training: one module per operator.

Nothing outside this package imports it; the market-trade jobs run without it.
"""
