"""sources of feedhouse."""
