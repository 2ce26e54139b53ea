"""Column functions: byte codecs for cell values and text helpers (white space, words, case)."""
