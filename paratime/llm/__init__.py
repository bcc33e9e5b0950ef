"""Text operators for preparing language-model training data.

Each module holds one operator with its own interface over any DataFrame that
has an id and a text column, and one job ``(spark, root)`` that applies it to
the whole ``documents`` table of a data folder. Unless a docstring says
otherwise, a null text counts as an empty one, rows are handled one by one
(repeated rows give repeated results), an empty table gives an empty result,
and columns other than the named ones are ignored.
"""
