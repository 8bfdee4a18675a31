"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. All its operators share three conventions:

- Null text is treated as an empty string, and text is never truncated.
- An output column overwrites an input column of the same name. No other name can collide.
- Intermediate results are written to the cluster's shared directory, so they survive executor loss.
"""
