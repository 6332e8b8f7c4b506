"""Operators that prepare text for training language models: cleaning, extraction,
filtering, near-duplicate removal, decontamination and tokenisation."""
