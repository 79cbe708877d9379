"""Change history: diffs between daily exports, and the persisted tables maintained from them."""
