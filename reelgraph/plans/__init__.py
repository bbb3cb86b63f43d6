"""User-level questions, each a short composition of operators."""
