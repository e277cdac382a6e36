"""Text operators for building language-model training data; no other package of the library needs them."""
