"""The numpy helpers that tasks apply to pictures."""
