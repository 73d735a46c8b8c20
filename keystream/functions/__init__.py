"""Column expressions shared by the operators: byte codecs, strict JSON field checks, windows, ids."""
