"""Storage-agnostic transformations that take DataFrames and return a DataFrame.

Parameter names indicate the input an operator expects:

``raw``
    Typed invoice lines as loaded, including duplicates and invalid rows.
``clean``
    The output of :func:`tillroll.operators.cleaning.clean_lines`.
``sales``
    Valid lines that may contain duplicates, which do not affect the operator's result. Passing
    :func:`tillroll.operators.cleaning.filter_sale_lines` output avoids the deduplication shuffle.
"""
