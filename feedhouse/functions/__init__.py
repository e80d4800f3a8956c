"""functions of feedhouse."""
