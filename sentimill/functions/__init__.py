"""Column-level building blocks: score parsing, text, phrase cleanup, stemming."""
