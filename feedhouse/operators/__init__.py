"""operators of feedhouse."""
