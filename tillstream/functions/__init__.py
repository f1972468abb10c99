"""Column expressions that parse untrusted text and never raise on invalid values."""
