"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns every input row with its output columns added. These overwrite
input columns of the same name; all other columns pass through, regardless of name.
"""
