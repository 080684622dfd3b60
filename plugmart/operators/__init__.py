"""Dataset-agnostic DataFrame operators that take their input columns as arguments."""
